"""Small tables made up for the tests, with the odd rows that every operator must bear."""

from __future__ import annotations

import random

WORDS = "river stone quiet lamp window garden winter letter bridge copper violet thunder".split()


def prose(seed: int, n_words: int) -> str:
    """Made-up text: short sentences of invented words in random order."""
    draw = random.Random(seed)
    words = [draw.choice(WORDS) + draw.choice(["", "s", "ed", "ing", "er"]) for _ in range(n_words)]
    return ". ".join(" ".join(words[i : i + 9]) for i in range(0, n_words, 9))


def documents(spark, texts, **extra):
    """(doc_id, text) with further constant columns that may clash with computed ones."""
    rows = [(i, text, *extra.values()) for i, text in enumerate(texts)]
    kinds = "".join(f", `{name}` string" for name in extra)
    return spark.createDataFrame(rows, f"doc_id long, text string{kinds}")


ODD = [None, "", " \n\t", "word", "x" * 200_000, prose(1, 120), prose(1, 120)]
