"""Quality rules as a ledger: every rule is evaluated once, policies are applied later.

`measure` takes the measurements of each whole text.  `ledger` turns them into one failure
bit per rule and keeps the measurements.  A policy is a named, versioned set of rules:
`apply_policy` reads it off the stored bits, so that a new policy needs no second pass over
the texts.  `ablation` counts, per rule, the documents that only this rule rejects.

Null and empty texts have no words and fail `few_words`.  Repeated rows are judged alike,
one result per row.  An empty table gives an empty ledger.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from pitwall.llm.texts import map_texts

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"

MEASURES = [
    ("n_words", "long"),
    ("word_chars", "long"),
    ("n_symbols", "long"),
    ("n_lines", "long"),
    ("n_dup_lines", "long"),
    ("n_repeat_words", "long"),
    ("n_upper_words", "long"),
]

# A rule's position is its bit in the ledger: add rules at the end, never reorder them.
# Each is a condition on the measurements under which a document fails.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "capitals": "100 * n_upper_words > 60 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 25 * n_words",
}

# Versioned policies: the rules that reject a document.
POLICIES = {
    "base": ("few_words", "repeated_phrases"),
    "2026-1": tuple(RULES),
}
CURRENT = "2026-1"


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice in the text."""
    n = len(words)
    if n < 4:
        return 0
    windows = np.fromiter(map(hash, zip(words, words[1:], words[2:])), np.int64, n - 2)
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not twice.size:
        return 0
    found = np.isin(windows, twice)
    covered = np.zeros(n, bool)
    for shift in range(3):
        covered[shift : n - 2 + shift] |= found
    return int(covered.sum())


def measure_text(text: str | None) -> tuple[int, ...]:
    """The values of MEASURES for one text."""
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    lines = Counter(line for line in text.split("\n") if line.strip(SPACES))
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        lines.total(),
        lines.total() - len(lines),
        repeated_words(words),
        sum(map(bytes.isupper, words)),
    )


def measure(df: DataFrame, *, text: str = "text", carry: Iterable[str] | None = None) -> DataFrame:
    """The measurements of each text, beside the carried input row in `doc`."""

    def compute(texts):
        rows = np.array([measure_text(t) for t in texts], np.int64).reshape(-1, len(MEASURES))
        return {name: rows[:, i] for i, (name, _) in enumerate(MEASURES)}

    return map_texts(df, MEASURES, compute, text=text, carry=carry)


def ledger(df: DataFrame, *, text: str = "text", carry: Iterable[str] | None = None) -> DataFrame:
    """Measurements and `failures`, a bit mask with one bit per failed rule."""
    bits = [
        F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
        for i, rule in enumerate(RULES.values())
    ]
    failed = reduce(Column.bitwiseOR, bits)
    return measure(df, text=text, carry=carry).withColumn("failures", failed)


def policy_mask(policy: str) -> int:
    """The rules of a policy as a bit mask."""
    order = list(RULES)
    return sum(1 << order.index(rule) for rule in POLICIES[policy])


def passes(policy: str = CURRENT) -> Column:
    """True where no rule of the policy failed."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy))) == 0


def apply_policy(entries: DataFrame, policy: str = CURRENT) -> DataFrame:
    """The ledger with the verdict of one policy in `kept`."""
    return entries.withColumn("kept", passes(policy))


def ablation(entries: DataFrame, policy: str = CURRENT) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it rejects.

    Documents are first counted per distinct bit mask, so the shuffle carries a few rows.
    """
    mask = F.col("failures").bitwiseAND(F.lit(policy_mask(policy)))
    order = list(RULES)
    rules = F.array(
        *[
            F.struct(F.lit(r).alias("rule"), F.lit(1 << order.index(r)).cast("long").alias("bit"))
            for r in POLICIES[policy]
        ]
    )
    return (
        entries.groupBy(mask.alias("mask"))
        .count()
        .select("mask", "count", F.inline(rules))
        .groupBy("rule")
        .agg(
            F.sum(F.when(F.col("mask").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0))
            .alias("n_failed"),
            F.sum(F.when(F.col("mask") == F.col("bit"), F.col("count")).otherwise(0))
            .alias("n_only_this_rule"),
        )
    )
