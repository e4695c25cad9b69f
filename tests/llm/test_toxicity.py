"""Toxicity grammar: clauses made up for the test, composition, and learned insults."""

import pytest

from pitwall.llm import toxicity
from rows import ODD, documents, prose

# Made-up clauses, each with the patterns it should match.
CLAUSES = {
    "the weather is fine": set(),
    "what a stupid plan": {"insult"},
    "you are an idiot": {"insult aimed"},
    "idiot, all of you": {"insult aimed"},
    "you are not an idiot": {"insult negated"},
    "she said he was a moron": {"insult reported"},
    "I will kill you": {"threat aimed"},
    "never kill time": {"threat negated"},
    "what a clown. you came": {"insult"},
}


def names(mask):
    return {p for i, p in enumerate(toxicity.PATTERNS) if mask >> i & 1}


def test_clauses(spark):
    rows = toxicity.patterns(documents(spark, list(CLAUSES), patterns="clash")).collect()
    assert {r.doc.text: names(r.patterns) for r in rows} == CLAUSES


def test_composition_equals_one_after_the_other():
    kinds = toxicity.ALPHABET
    for first in kinds:
        for second in kinds:
            for third in kinds:
                word = [first, second, third, "insult", "end"]
                parts = toxicity.TARGET.read(toxicity.NEGATION.read(toxicity.REPORT.read(word)))
                assert toxicity.GRAMMAR.read(word) == parts


def test_learned_insults_and_weights(spark, monkeypatch):
    rows = [(f"{prose(i, 30)} blorgh {prose(-i, 30)}" if i % 4 == 0 else prose(i, 60), int(i % 4 == 0))
            for i in range(200)]
    rows += [("a copy with the word zzyx", 1)] * 30
    labelled = spark.createDataFrame([*rows, (None, 1), ("x", None)], "text string, label int")
    learned = toxicity.learn_insults(labelled)
    words = {row.word for row in learned.collect()}
    assert "blorgh" in words and "zzyx" not in words
    found = toxicity.patterns(labelled, learned)
    with monkeypatch.context() as patch:  # the same when there are too many words to share
        patch.setattr(toxicity, "SHARED_INSULTS", 0)
        joined = toxicity.patterns(labelled, learned)
        assert sorted(joined.collect(), key=repr) == sorted(found.collect(), key=repr)
    weights = toxicity.fit(toxicity.patterns(labelled, learned, carry=["label"]).selectExpr("patterns", "doc.label"))
    scores = {r.patterns: r.score for r in found.withColumn("score", toxicity.score(weights)).collect()}
    assert scores[1] > 0.5 > scores[0]


def test_odd_rows_and_no_labels(spark):
    found = toxicity.patterns(documents(spark, ODD))
    assert {r.patterns for r in found.collect()} == {0}
    weights = toxicity.fit(found.selectExpr("patterns", "cast(null as int) label"))
    assert weights.tolist() == pytest.approx([*toxicity.PRIOR.values(), toxicity.PRIOR_BIAS])
