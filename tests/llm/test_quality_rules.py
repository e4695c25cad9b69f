"""Quality rules: measurements against a plain count, ledger, policies and ablation."""

import re

from pitwall.llm import quality_rules as rules
from rows import ODD, documents, prose


def plain(text):
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words, counted one by one."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return (
        len(words),
        sum(map(len, words)),
        sum(c in "#*$%&|<>" for c in text),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(inside),
    )


def test_measurements_match_a_plain_count(spark):
    texts = [*ODD, "a b c a b c d", "a a a a", "é é #1\nx\nx\n\n\nx", "a b\x1cc d"]
    found = rules.measure(documents(spark, texts, n_words="clash")).collect()
    assert len(found) == len(texts)
    for row in found:
        got = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert got == plain(row.doc.text)
        assert row.doc.n_words == "clash"


def test_policies_read_the_same_ledger(spark):
    good = prose(3, 200)
    texts = [good, "short", "stop now " * 60, " ".join(f"{w}###" for w in good.split()), good.upper()]
    entries = rules.ledger(documents(spark, texts)).cache()
    kept = {p: [r.kept for r in rules.apply_policy(entries, p).orderBy("doc.doc_id").collect()]
            for p in rules.POLICIES}
    assert kept["base"] == [True, False, False, True, True]
    assert kept["2026-1"] == [True, False, False, False, False]
    effect = {r.rule: (r.n_failed, r.n_only_this_rule) for r in rules.ablation(entries).collect()}
    assert effect["few_words"] == (1, 1)
    assert effect["symbols"] == (1, 1)
    assert effect["capitals"] == (1, 1)


def test_empty_table(spark):
    assert rules.ledger(documents(spark, ["x"]).limit(0)).collect() == []
