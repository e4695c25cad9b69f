"""Benchmark decontamination by spaced seeds.

A seed is a window of words of which a fixed mask ignores some positions, so that a passage
is still found where single words were replaced.  The seeds of every document are looked up
among those of the benchmark.  Around each shared seed, the two texts are aligned word by
word: they overlap if, in some stretch of STRETCH words (or the whole benchmark text, if it
is shorter), at least MIN_EQUAL of the words are equal.  The masks together find every
stretch of 16 words with up to three replaced ones, wherever those stand.  A shorter benchmark
text is cut into one more piece than words may be replaced, so one piece always stays whole; each
piece is a seed that ignores the rest.

The benchmark is a stated set of queries against all documents.  It is indexed in blocks of
bounded size, each of which passes over the documents once; one block holds several million
words.  Nothing is shuffled.

Words are compared without regard to the case of A-Z.  Null and empty texts overlap with
nothing.  Benchmark texts of fewer than `least_words` words are left out (by default none).
Repeated rows are reported alike.  Without benchmark rows nothing overlaps.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
from pyspark.sql import DataFrame, functions as F

from pitwall.llm.shingles import GOLDEN, in_bit_set, mix, word_hashes
from pitwall.llm.texts import map_texts

# 1: the word counts, 0: it is ignored.
MASKS = ("111111", "11100111", "111001011", "1111100001")
STRETCH, MIN_EQUAL = 16, 0.8
INDEX_CHARS = 1 << 24
FILTER_BITS = 26


def seed(words: np.ndarray, mask: str) -> np.ndarray:
    """The hash of the words that a mask counts, for the window that starts at each word."""
    starts = max(words.size - len(mask) + 1, 0)
    value = np.full(starts, int(mask, 2), np.uint64)
    for offset, counts in enumerate(mask):
        if counts == "1":
            value = (value ^ words[offset : offset + starts]) * GOLDEN
            value ^= value >> np.uint64(29)
    return mix(value)


def benchmark_seeds(words: np.ndarray) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Masks with the seeds of a benchmark text and where each stands."""
    if words.size >= STRETCH:
        for mask in MASKS:
            values = seed(words, mask)
            yield mask, values, np.arange(values.size)
    elif words.size:
        replaced = words.size - ceil(MIN_EQUAL * words.size)
        for piece in np.array_split(np.arange(words.size), replaced + 1):
            mask = "1" * piece.size
            yield mask, seed(words[piece], mask), piece[:1]


@dataclass
class BenchmarkIndex:
    """Seeds in ascending order, where each stands, and the words of the texts."""

    masks: list[str]
    keys: list
    texts: list[np.ndarray]
    seeds: np.ndarray
    item: np.ndarray
    position: np.ndarray
    known: np.ndarray

    @classmethod
    def build(cls, keys: list, texts: list[str | None]) -> BenchmarkIndex:
        words = [word_hashes(t) for t in texts]
        masks, found = set(), []
        for item, text in enumerate(words):
            for mask, values, at in benchmark_seeds(text):
                masks.add(mask)
                found.append((values, np.full(values.size, item), at))
        value, item, position = (
            np.concatenate([np.zeros(0, kind), *(f[i] for f in found)]).astype(kind)
            for i, kind in enumerate((np.uint64, np.int64, np.int64))
        )
        order = np.argsort(value, kind="stable")
        known = np.zeros(1 << FILTER_BITS, bool)
        known[(value & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)] = True
        known = np.packbits(known, bitorder="little")
        return cls(sorted(masks), keys, words, value[order], item[order], position[order], known)

    def overlaps(self, text: str | None) -> list[dict]:
        """The benchmark texts that overlap with a text, each at its best alignment."""
        words = word_hashes(text)
        shifts = [(np.zeros(0, np.int64),) * 2]
        for mask in self.masks:
            values = seed(words, mask)
            at = np.flatnonzero(in_bit_set(self.known, values, FILTER_BITS))
            first = np.searchsorted(self.seeds, values[at], "left")
            times = np.searchsorted(self.seeds, values[at], "right") - first
            entry = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
            shifts.append((self.item[entry], np.repeat(at, times) - self.position[entry]))
        item, shift = (np.concatenate(x) for x in zip(*shifts))
        best: dict[int, dict] = {}
        for i, start in np.unique(np.stack([item, shift], 1), axis=0).tolist():
            low, high = max(start, 0), min(start + self.texts[i].size, words.size)
            equal = words[low:high] == self.texts[i][low - start : high - start]
            stretch = min(STRETCH, self.texts[i].size)
            if equal.size < stretch:
                continue
            sums = np.r_[0, np.cumsum(equal)]
            if (sums[stretch:] - sums[:-stretch]).max() < MIN_EQUAL * stretch:
                continue
            if i not in best or equal.sum() > best[i]["n_equal"]:
                best[i] = {
                    "item": self.keys[i],
                    "first_word": low,
                    "n_words": equal.size,
                    "n_equal": int(equal.sum()),
                }
        return list(best.values())


def index_blocks(
    benchmark: DataFrame, text: str, key: str, least_words: int
) -> Iterator[BenchmarkIndex]:
    """The benchmark as indexes of about INDEX_CHARS characters each."""
    texts = benchmark.select(F.col(key), F.col(text).cast("string").alias("text")).dropna(
        subset=["text"]
    )
    if least_words > 1:
        texts = texts.where(F.size(F.split(F.trim("text"), r"[ \t-\r]+")) >= least_words)
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // INDEX_CHARS
    for block in range(blocks):
        part = texts.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        yield BenchmarkIndex.build([r[0] for r in part], [r[1] for r in part])


def overlaps_with(
    df: DataFrame, index: BenchmarkIndex, kind: str, text: str, carry: Iterable[str] | None
) -> DataFrame:
    """Each row with the array `overlaps` for one block of the benchmark."""
    shared = df.sparkSession.sparkContext.broadcast(index)

    def compute(texts):
        return {"overlaps": [shared.value.overlaps(t) for t in texts]}

    field = f"array<struct<item: {kind}, first_word: long, n_words: long, n_equal: long>>"
    return map_texts(df, [("overlaps", field)], compute, text=text, carry=carry)


def find_overlaps(
    df: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    item_text: str = "text",
    item_key: str = "item_id",
    least_words: int = 1,
    carry: Iterable[str] | None = None,
) -> DataFrame:
    """One row per document and benchmark text that overlap.

    `first_word` is where the aligned part starts in the document, `n_words` its length and
    `n_equal` the number of equal words.
    """
    kind = benchmark.schema[item_key].dataType.simpleString()
    found = [
        overlaps_with(df, index, kind, text, carry).select("doc", F.inline("overlaps"))
        for index in index_blocks(benchmark, item_text, item_key, least_words)
    ]
    return reduce(DataFrame.unionByName, found)


def without_overlaps(
    df: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    item_text: str = "text",
    item_key: str = "item_id",
    least_words: int = 1,
) -> DataFrame:
    """The rows of the input that overlap with no benchmark text."""
    kind = benchmark.schema[item_key].dataType.simpleString()
    for index in index_blocks(benchmark, item_text, item_key, least_words):
        df = overlaps_with(df, index, kind, text, None).where("size(overlaps) = 0").select("doc.*")
    return df
