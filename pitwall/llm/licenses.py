"""License notices in texts, found by ordered signature rules.

A text is read as words in lower case.  A signature is a license name in one of several frames
("licensed under the ...", "subject to the ..."), a short name or SPDX identifier where only a
license can stand ("SPDX-License-Identifier: MIT OR ISC", "released under MIT"), or a sentence
that is characteristic of a license's own text.  Each has one fixed word, its
keyword: only where a keyword stands are the signatures of that keyword tried, on the words
before and after it.  Of those that match there, the first in order of priority counts.  A
detection whose words lie inside those of a longer or more important one is suppressed.

Only built-in functions are used, within the row: nothing is shuffled.

Null texts count as empty; texts without a license have no labels and score 0.  Repeated rows
are read alike.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A signature spans at most this many words on either side of its keyword.
REACH = 20

# Exact phrases with a fixed label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

VERSION = r"(?: as published by the free software foundation)?(?: either)?(?: version| v)?"
# License names as patterns over words; the keyword is in angle brackets.  More specific names
# stand before more general ones.
NAMES = [
    ("agpl-3", rf"(?:gnu )?affero general public <license>{VERSION} v?3"),
    ("agpl-3", r"<agpl>(?: version| v)? v?3(?: 0)?"),
    ("agpl-3", r"<agplv3>"),
    ("agpl", r"(?:gnu )?affero general public <license>"),
    ("lgpl-3", rf"(?:gnu )?lesser general public <license>{VERSION} v?3"),
    ("lgpl-3", r"<lgpl>(?: version| v)? v?3(?: 0)?"),
    ("lgpl-3", r"<lgplv3>"),
    ("lgpl-2.1", rf"(?:gnu )?(?:lesser|library) general public <license>{VERSION} v?2(?: 1)?"),
    ("lgpl-2.1", r"<lgpl>(?: version| v)? v?2 1"),
    ("lgpl-2", r"<lgpl>(?: version| v)? v?2(?: 0)?"),
    ("lgpl", r"(?:gnu )?(?:lesser|library) general public <license>"),
    ("lgpl", r"<lgpl>"),
    ("gpl-3", rf"(?:gnu )?general public <license>{VERSION} v?3"),
    ("gpl-3", r"(?:gnu )?<gpl>(?: version| v)? v?3(?: 0)?"),
    ("gpl-3", r"<gplv3>"),
    ("gpl-2", rf"(?:gnu )?general public <license>{VERSION} v?2"),
    ("gpl-2", r"(?:gnu )?<gpl>(?: version| v)? v?2(?: 0)?"),
    ("gpl-2", r"<gplv2>"),
    ("gpl", r"gnu general public <license>"),
    ("gpl", r"(?:gnu )?<gpl>"),
    ("gfdl", r"gnu free documentation <license>"),
    ("apache-2", r"apache(?: software)? <license>(?: version| v)? v?2(?: 0)?"),
    ("apache-2", r"<apache> 2 0"),
    ("apache-1.1", r"apache(?: software)? <license>(?: version| v)? v?1(?: 1)?"),
    ("apache", r"apache(?: software)? <license>"),
    ("bsd-4", r"(?:4 clause|four clause|original) bsd <license>"),
    ("bsd-3", r"(?:3 clause|three clause|new|revised|modified) bsd <license>"),
    ("bsd-3", r"<bsd> 3 clause(?: license)?"),
    ("bsd-2", r"(?:2 clause|two clause|simplified|freebsd) bsd <license>"),
    ("bsd-2", r"<bsd> 2 clause(?: license)?"),
    ("bsd-0", r"<0bsd>"),
    ("bsd", r"bsd(?: style)? <license>"),
    ("mit-0", r"mit no attribution <license>"),
    ("mit", r"(?:mit|expat|x11)(?: style)? <license>"),
    ("isc", r"isc <license>"),
    ("zlib", r"zlib(?: libpng)? <license>"),
    ("boost-1", r"boost software <license>(?: version)?(?: 1 0)?"),
    ("mpl-2", r"mozilla public <license>(?: version| v)? v?2(?: 0)?"),
    ("mpl-2", r"<mpl>(?: version| v)? v?2(?: 0)?"),
    ("mpl-1.1", r"mozilla public <license>(?: version| v)? v?1 1"),
    ("mpl", r"mozilla public <license>"),
    ("epl-2", r"eclipse public <license>(?: version| v)? v?2(?: 0)?"),
    ("epl-1", r"eclipse public <license>(?: version| v)?(?: 1 0)?"),
    ("eupl", r"european union public <licence>"),
    ("eupl", r"european union public <license>"),
    ("eupl", r"<eupl>(?: version| v)?(?: 1 [12])?"),
    ("cddl", r"common development and distribution <license>"),
    ("artistic-2", r"artistic <license>(?: version)? 2(?: 0)?"),
    ("artistic-1", r"artistic <license>"),
    ("psf-2", r"python software foundation <license>"),
    ("postgresql", r"postgresql <license>"),
    ("ofl-1.1", r"(?:sil )?open font <license>(?: version)?(?: 1 1)?"),
    ("odbl-1", r"(?:open data commons )?open database <license>"),
    ("ms-pl", r"microsoft public <license>"),
    ("ms-rl", r"microsoft reciprocal <license>"),
    ("cpal", r"common public attribution <license>"),
    ("upl-1", r"universal permissive <license>"),
    ("unlicense", r"<unlicense>"),
    ("wtfpl", r"<wtfpl>"),
    ("cc0", r"<cc0>(?: 1 0)?"),
    ("cc0", r"creative <commons> zero"),
    ("cc-by-nc-sa", r"<cc> by nc sa(?: \d \d)?"),
    ("cc-by-nc-nd", r"<cc> by nc nd(?: \d \d)?"),
    ("cc-by-nc", r"<cc> by nc(?: \d \d)?"),
    ("cc-by-sa", r"<cc> by sa(?: \d \d)?"),
    ("cc-by-nd", r"<cc> by nd(?: \d \d)?"),
    ("cc-by", r"<cc> by(?: \d \d)?"),
    ("cc-by-nc-sa", r"creative <commons> attribution non ?commercial share ?alike"),
    ("cc-by-nc-nd", r"creative <commons> attribution non ?commercial no ?deriv(?:ative)?s"),
    ("cc-by-nc", r"creative <commons> attribution non ?commercial"),
    ("cc-by-sa", r"creative <commons> attribution share ?alike"),
    ("cc-by-nd", r"creative <commons> attribution no ?deriv(?:ative)?s"),
    ("cc-by", r"creative <commons> attribution"),
    ("public-domain", r"(?:in|into|to) the public <domain>"),
    ("proprietary", r"all rights <reserved>"),
]
# What may stand before a name, and how sure a notice in that form is.
FRAMES = [
    (r"spdx license identifier ", 1.0),
    (
        r"(?:licen[sc]ed|released|distributed|available|provided|published|dedicated|issued)"
        r"(?: under| by)?(?: the)?(?: terms of)?(?: the| an?)? ",
        1.0,
    ),
    (r"(?:subject to|according to|governed by)(?: the)?(?: terms of)?(?: the| an?)? ", 0.9),
    (r"(?:under|see|use|uses)(?: the| an?)? ", 0.7),
    (r"", 0.5),
]

# Short names and SPDX identifiers as patterns over words.  Many are ordinary words elsewhere, so
# they count only after one of LEADS, or joined by "or" or "and" to a short name that does.
V = r"(?: version| v)? ?v?"
LATER = r"(?: 0)?(?: or later| only)?"
SHORT_NAMES = [
    ("mit-0", r"mit 0"),
    ("mit", r"(?:mit|expat|x11)(?: modern variant)?"),
    ("isc", r"isc"),
    ("zlib", r"zlib(?: acknowledgement)?"),
    ("libpng-2", r"libpng 2 0"),
    ("bsd-0", r"0bsd"),
    ("bsd-1", r"bsd 1 clause"),
    ("bsd-2", r"bsd 2(?: clause)?(?: patent| views)?"),
    ("bsd-3", r"bsd 3(?: clause)?(?: clear| lbnl| attribution| modification)?"),
    ("bsd-4", r"bsd 4(?: clause)?(?: uc| shortened)?"),
    ("bsd", r"bsd"),
    ("apache-1", r"apache 1 0"),
    ("apache-1.1", r"apache 1 1"),
    ("apache-2", rf"apache{V}2(?: 0)?"),
    ("apache", r"apache"),
    ("agpl-1", rf"agpl 1{LATER}"),
    ("agpl-3", rf"(?:gnu )?agpl{V}3{LATER}"),
    ("agpl", r"(?:gnu )?agpl"),
    ("lgpl-2.1", rf"(?:gnu )?lgpl{V}2 1(?: or later| only)?"),
    ("lgpl-2", rf"(?:gnu )?lgpl{V}2{LATER}"),
    ("lgpl-3", rf"(?:gnu )?lgpl{V}3{LATER}"),
    ("lgpl", r"(?:gnu )?lgpl"),
    ("gpl-1", rf"(?:gnu )?gpl{V}1{LATER}"),
    ("gpl-2", rf"(?:gnu )?gpl{V}2{LATER}"),
    ("gpl-3", rf"(?:gnu )?gpl{V}3{LATER}"),
    ("gpl", r"(?:gnu )?gpl"),
    ("gfdl", r"gfdl(?: 1 [123])?(?: no invariants| invariants)?(?: or later| only)?"),
    ("mpl-1", r"mpl 1 0"),
    ("mpl-1.1", rf"mpl{V}1 1"),
    ("mpl-2", rf"mpl{V}2(?: 0)?(?: no copyleft exception)?"),
    ("mpl", r"mpl"),
    ("epl-1", rf"epl{V}1(?: 0)?"),
    ("epl-2", rf"epl{V}2(?: 0)?"),
    ("epl", r"epl"),
    ("eupl", r"eupl(?: 1 [012])?"),
    ("boost-1", r"(?:bsl 1 0|boost(?: 1 0)?)"),
    ("busl-1.1", r"busl 1 1"),
    ("cddl", r"cddl(?: 1 [01])?"),
    ("cpl-1", r"cpl 1 0"),
    ("ipl-1", r"ipl 1 0"),
    ("cpal", r"cpal 1 0"),
    ("artistic-1", r"artistic 1 0(?: perl| cl8)?"),
    ("artistic-2", r"artistic 2 0"),
    ("psf-2", r"(?:psf|python) 2 0(?: 1)?"),
    ("postgresql", r"postgresql"),
    ("ofl-1.1", r"ofl(?: 1 [01])?(?: no rfn| rfn)?"),
    ("odbl-1", r"odbl(?: 1 0)?"),
    ("odc-by-1", r"odc by 1 0"),
    ("pddl-1", r"pddl 1 0"),
    ("cdla-permissive", r"cdla permissive [12] 0"),
    ("cdla-sharing", r"cdla sharing 1 0"),
    ("ms-pl", r"ms pl"),
    ("ms-rl", r"ms rl"),
    ("upl-1", r"upl 1 0"),
    ("afl", r"afl [123] [012]"),
    ("osl", r"osl [123] [01]"),
    ("ncsa", r"ncsa"),
    ("hpnd", r"hpnd(?: sell variant)?"),
    ("ntp", r"ntp"),
    ("curl", r"curl"),
    ("openssl", r"openssl"),
    ("php-3", r"php 3 (?:0|01)"),
    ("ruby", r"ruby"),
    ("vim", r"vim"),
    ("tcl", r"tcl"),
    ("w3c", r"w3c(?: 19980720| 20150513)?"),
    ("unicode", r"unicode (?:3 0|dfs 201[56]|tou)"),
    ("json", r"json"),
    ("blueoak-1", r"blueoak 1 0 0"),
    ("mulan-psl", r"mulanpsl [12] 0"),
    ("cecill-2.1", r"cecill 2 1"),
    ("cecill-b", r"cecill b"),
    ("cecill-c", r"cecill c"),
    ("sspl-1", r"sspl(?: 1 0)?"),
    ("elastic-2", r"elastic 2 0"),
    ("beerware", r"beerware"),
    ("unlicense", r"unlicense"),
    ("wtfpl", r"wtfpl"),
    ("cc0", r"cc0(?: 1 0)?"),
    ("cc-by-nc-sa", r"cc by nc sa(?: \d \d)?"),
    ("cc-by-nc-nd", r"cc by nc nd(?: \d \d)?"),
    ("cc-by-nc", r"cc by nc(?: \d \d)?"),
    ("cc-by-sa", r"cc by sa(?: \d \d)?"),
    ("cc-by-nd", r"cc by nd(?: \d \d)?"),
    ("cc-by", r"cc by(?: \d \d)?"),
]
UNDER = r" under(?: the)?(?: terms of)?(?: the| an?)?(?: both| either)?"
LEADS = [
    r"spdx license <identifier>",
    *(f"<{verb}>{UNDER}" for verb in ("licensed", "licenced", "released", "distributed", "available", "published")),
]
# Stands for an "or" or "and" between two short names; no text holds it as a word.
JOINED = "+"

# Characteristic sentences of the license texts themselves.
SENTENCES = [
    ("boost-1", r"permission is hereby granted free of <charge> to any person or organization obtaining"),
    ("unicode", r"permission is hereby granted free of <charge> to any person obtaining a copy of (?:the unicode )?data files"),
    ("upl-1", r"permission is hereby granted free of <charge> to any person obtaining a copy of this software associated documentation"),
    ("ofl-1.1", r"permission is hereby granted free of <charge> to any person obtaining a copy of the font software"),
    ("ncsa", r"permission is hereby granted free of <charge> to any person obtaining a copy of this software and associated documentation files the software to deal with"),
    ("mit", r"permission is hereby granted free of <charge>"),
    ("bsd-0", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without <fee> is hereby granted the software"),
    ("isc", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without <fee> is hereby granted"),
    ("postgresql", r"for any purpose without <fee> and without a written agreement is hereby granted"),
    ("hpnd", r"this software and its documentation for any purpose(?: and| is hereby granted)? without <fee>"),
    ("bsd", r"<redistribution> and use in source and binary forms"),
    ("bsd-3", r"may be used to <endorse> or promote products derived from this software without specific prior written permission"),
    ("bsd-4", r"all <advertising> materials mentioning features or use of this software must display"),
    ("apache-2", r"terms and conditions for use <reproduction> and distribution"),
    ("gpl-3", r"the gnu general public license is a free <copyleft> license"),
    ("agpl-3", r"the gnu affero general public license is a free <copyleft> license"),
    ("gpl-2", r"licenses for most software are <designed> to take away your freedom to share and change it by contrast the gnu general public license is"),
    ("lgpl-2.1", r"licenses for most software are <designed> to take away your freedom to share and change it by contrast the gnu general public licenses are"),
    ("gfdl", r"the purpose of this license is to make a manual <textbook>"),
    ("zlib", r"<altered> source versions must be plainly marked as such"),
    ("unlicense", r"this is free and <unencumbered> software released into the public domain"),
    ("wtfpl", r"do what the <fuck> you want to(?: public license)?"),
    ("beerware", r"you can do whatever you want with this <stuff>"),
    ("json", r"the software shall be used for good not <evil>"),
    ("artistic-1", r"copyright holder maintains some <semblance> of artistic control"),
    ("openssl", r"software developed by the <openssl> project for use in the openssl toolkit"),
    ("cc0", r"associated a work with this deed has <dedicated> the work to the public domain"),
    ("busl-1.1", r"redistribute and make non <production> use of the licensed work"),
    ("elastic-2", r"you may not provide the software to third parties as a <hosted> or managed service"),
]


def signatures() -> dict[str, list[dict]]:
    """Every signature by keyword, in order of priority."""
    framed = [(label, frame, name, weight) for label, name in NAMES for frame, weight in FRAMES]
    framed += [(label, "", sentence, 1.0) for label, sentence in SENTENCES]
    for label, name in SHORT_NAMES:
        framed += [(label, "", f"{lead} {name}", 1.0) for lead in [*LEADS, f"<{JOINED}>"]]
    rules = defaultdict(list)
    for order, (label, frame, name, weight) in enumerate(framed):
        before, _, rest = name.partition("<")
        keyword, _, after = rest.partition(">")
        rules[keyword].append(
            {
                "order": order,
                "label": label,
                "weight": weight,
                "before": f"(?:^| ){frame}{before}$",
                "after": f"^{after}(?: |$)",
            }
        )
    return dict(rules)


def with_joined(words: Column) -> Column:
    """Words with JOINED for each "or" and "and" that follows a short name after one of LEADS."""
    leads = "|".join(lead.replace("<", "").replace(">", "") for lead in LEADS)
    names = "|".join(name for _, name in SHORT_NAMES)
    exception = r"(?: with (?:[a-z0-9]+ ){1,4}(?:exception|note)(?: \d \d)?)?"
    joined = rf"((?: (?:{leads})|(?!^)\G) (?:{names})(?: licen[sc]e)?{exception}) (?:or|and)(?= )"
    return F.regexp_replace(words, F.lit(joined), F.lit(f"$1 {JOINED}"))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """An expression over a value that is computed once."""
    return F.transform(F.array(value), use)[0]


def n_words(text: Column) -> Column:
    """How many words a text of words has."""
    text = F.trim(text)
    return F.when(text == "", 0).otherwise(F.regexp_count(text, F.lit(" ")) + 1)


def detect(words: Column) -> Column:
    """Detections in an array of words: (order, start, end, label, weight), suppressed ones out."""
    rules = signatures()
    kind = "map<string,array<struct<order:int,label:string,weight:double,before:string,after:string>>>"
    table = F.from_json(F.lit(json.dumps(rules)), kind)

    def at_keyword(hit: Column) -> Column:
        place = hit["place"]
        before = F.array_join(
            F.slice(words, F.greatest(place - REACH, F.lit(0)) + 1, F.least(place, F.lit(REACH))), " "
        )
        after = F.array_join(F.slice(words, place + 2, F.lit(REACH)), " ")
        before, after = F.concat(before, F.lit(" ")), F.concat(F.lit(" "), after)

        def found(around: Column) -> Column:
            own = F.filter(
                F.element_at(table, hit["word"]),
                lambda r: F.rlike(around["before"], r["before"])
                & F.rlike(around["after"], r["after"]),
            )
            return F.transform(
                own,
                lambda r: F.struct(
                    r["order"].alias("order"),
                    (place - n_words(F.regexp_substr(around["before"], r["before"]))).alias("start"),
                    (place + n_words(F.regexp_substr(around["after"], r["after"]))).alias("end"),
                    r["label"].alias("label"),
                    r["weight"].alias("weight"),
                ),
            )

        return F.array_min(let(F.struct(before.alias("before"), after.alias("after")), found))

    places = F.transform(words, lambda w, i: F.struct(i.alias("place"), w.alias("word")))
    keywords = F.filter(places, lambda x: x["word"].isin(list(rules)))
    found = F.filter(F.transform(keywords, at_keyword), lambda d: d.isNotNull())

    def unsuppressed(all_: Column) -> Column:
        # one detection per keyword: those that reach over this one are among its neighbours
        return F.filter(
            all_,
            lambda d, i: ~F.exists(
                F.slice(all_, F.greatest(i - 2 * REACH, F.lit(0)) + 1, F.lit(4 * REACH + 1)),
                lambda e: (e["start"] <= d["start"])
                & (e["end"] >= d["end"])
                & ((e["end"] - e["start"] > d["end"] - d["start"]) | (e["order"] < d["order"])),
            ),
        )

    return let(found, unsuppressed)


def find_licenses(df: DataFrame, *, text: str = "text") -> DataFrame:
    """Each row, in `doc`, with its words and license detections.

    `n_words`; `n_phrases`, `first_word` and `last_word` of the PHRASES (words from 0, null
    without any) and `phrase_labels`; `detections`, `labels` (of both, distinct and sorted) and
    `score`, the surest notice.
    """
    spaced = F.concat(F.lit(" "), F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), NO_WORD, " "), F.lit(" "))
    phrase = "(?<= )(?:" + "|".join(PHRASES) + ")(?= )"
    keywords = " (?:" + "|".join(k for k in signatures() if k != JOINED) + ") "
    has_phrase = F.col("n_phrases") > 0
    before_first = F.regexp_extract("words", rf"(?s)^(.*?){phrase}", 1)
    before_last = F.regexp_extract("words", rf"(?s)^(.*){phrase}", 1)
    phrase_labels = F.array_compact(
        F.array(*[F.when(F.contains("words", F.lit(f" {p} ")), label) for p, label in PHRASES.items()])
    )
    none = "array<struct<order:int,start:int,end:int,label:string,weight:double>>"
    detections = F.when(
        F.rlike("words", F.lit(keywords)), let(F.split(F.trim(with_joined(F.col("words"))), " "), detect)
    ).otherwise(F.array().cast(none))
    labels = F.array_sort(F.array_union("phrase_labels", F.transform("detections", lambda d: d["label"])))
    sure = F.array_max(F.transform("detections", lambda d: d["weight"]))
    return (
        df.select(F.struct("*").alias("doc"), spaced.alias("words"))
        .withColumns(
            {
                "n_words": n_words(F.col("words")).cast("long"),
                "n_phrases": F.regexp_count("words", F.lit(phrase)).cast("long"),
            }
        )
        .withColumns(
            {
                "first_word": F.when(has_phrase, n_words(before_first)).cast("long"),
                "last_word": F.when(has_phrase, n_words(before_last)).cast("long"),
                "phrase_labels": F.when(has_phrase, F.array_sort(phrase_labels)).otherwise(
                    F.array().cast("array<string>")
                ),
                "detections": detections,
            }
        )
        .drop("words")
        .withColumns(
            {
                "labels": labels,
                "score": F.greatest(
                    F.coalesce(sure, F.lit(0.0)), F.when(has_phrase, 0.9).otherwise(0.0)
                ),
            }
        )
    )
