"""License notices: made-up texts with overlapping and repeated notices."""

import random
import re

import pytest

from pitwall.llm import licenses
from pitwall.llm.licenses import find_licenses, signatures
from rows import ODD, documents

# Made-up notices with the labels they should get.
NOTICES = {
    "Licensed under the Apache License, Version 2.0": ["apache-2"],
    "GNU Lesser General Public License v2.1 or, at your option, GPL-3.0": ["gpl-3", "lgpl-2.1"],
    "SPDX-License-Identifier: AGPL-3.0": ["agpl-3"],
    "this work is licensed under CC BY-NC-SA 4.0": ["cc-by-nc", "cc-by-nc-sa"],
    "released under the 3-clause BSD license.": ["bsd-3"],
    "we permit license plates": [],
    "SPDX-License-Identifier: MIT": ["mit"],
    "// SPDX-License-Identifier: ISC": ["isc"],
    "SPDX-License-Identifier: Zlib": ["zlib"],
    "SPDX-License-Identifier: EPL-2.0": ["epl-2"],
    "SPDX-License-Identifier: BSL-1.0": ["boost-1"],
    "SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR MIT": ["gpl-2", "mit"],
    "SPDX-License-Identifier: ISC AND Zlib OR NCSA": ["isc", "ncsa", "zlib"],
    "Licensed under MIT": ["mit"],
    "dual licensed under Apache 2.0 or MIT.": ["apache-2", "mit"],
    "released under the terms of the ISC": ["isc"],
    "er kam mit dem Hund or MIT": [],
}


def test_notices(spark):
    rows = find_licenses(documents(spark, list(NOTICES), labels="clash")).collect()
    assert {r.doc.text: r.labels for r in rows} == NOTICES
    assert all((r.score > 0) == bool(r.labels) for r in rows)


def test_phrases_are_counted_and_placed(spark):
    text = "x under the MIT license, CC BY NC / cc by nc; under the\nMIT\tlicense under the mit"
    row = find_licenses(documents(spark, [text])).first()
    assert (row.n_words, row.n_phrases, row.first_word, row.last_word) == (18, 4, 1, 11)
    assert row.phrase_labels == ["cc-by-nc", "mit"]


def test_places_equal_a_plain_count(spark):
    """Random texts with characters that some tools take for ends of lines or for letters."""
    rng = random.Random(6)
    parts = ["under", "the", "MIT", "license", "apache", "version", "2", "cc", "by", "nc", "x", "é",
             "a\u2028b", "\u0085", "\u2029x", "😀"]
    phrases = ["under the mit license", "apache license version 2", "cc by nc"]
    texts = [" ".join(rng.choices(parts, k=40)) for _ in range(200)]
    texts += [t + "\u2028" + " \u0085 ".join(phrases) + " " + t for t in texts]
    for row in find_licenses(documents(spark, texts)).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", row.doc.text.lower())
        places = sorted(
            i for i in range(len(words)) for p in phrases if words[i : i + len(p.split())] == p.split()
        )
        ends = (places[0], places[-1]) if places else (None, None)
        assert (row.n_words, row.n_phrases, row.first_word, row.last_word) == (len(words), len(places), *ends)


def test_many_notices_in_one_text(spark):
    row = find_licenses(documents(spark, ["under the MIT license. " * 2000])).first()
    assert (row.n_phrases, len(row.detections), row.labels) == (2000, 2000, ["mit"])


def test_odd_rows(spark):
    rows = find_licenses(documents(spark, ODD)).orderBy("doc.doc_id").collect()
    assert [r.n_words for r in rows[:5]] == [0, 0, 0, 1, 1]
    assert all(r.labels == [] and r.score == pytest.approx(0) for r in rows)
    assert find_licenses(documents(spark, ODD).limit(0)).collect() == []


def test_hundreds_of_signatures():
    assert sum(map(len, signatures().values())) > 300


def test_every_short_name_and_sentence(spark):
    """Each pattern in its plainest form, without its optional parts, gets a label of its own."""
    cases = {}
    for label, name in [*licenses.SHORT_NAMES, *licenses.SENTENCES]:
        plain = name
        while "(?:" in plain and plain != (plain := re.sub(r"\(\?:[^()]*\)\?", "", plain)):
            pass
        plain = re.sub(r"\(\?:([^()|]*)[^()]*\)", r"\1", plain)
        plain = re.sub(r"\[(.)[^]]*\]", r"\1", plain).replace(" ?v?", " ").replace("<", "").replace(">", "")
        lead = "" if "<" in name else "SPDX-License-Identifier: "
        cases[lead + plain] = label
    rows = find_licenses(documents(spark, list(cases))).collect()
    assert {r.doc.text: r.labels for r in rows if cases[r.doc.text] not in r.labels} == {}


def test_license_texts(spark):
    texts = {
        "Permission is hereby granted, free of charge, to any person obtaining a copy": ["mit"],
        "Redistribution and use in source and binary forms, with or without": ["bsd"],
        "This is free and unencumbered software released into the public domain.": ["unlicense"],
    }
    rows = find_licenses(documents(spark, list(texts))).collect()
    assert {r.doc.text: r.labels for r in rows} == texts
