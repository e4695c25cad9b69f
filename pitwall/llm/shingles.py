"""Word shingles and bit sets of hashed values."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, functions as F

GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a one-to-one mapping)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of the words of a text, A-Z in lower case.

    Words are runs of anything but space and the control characters 9 to 13.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct runs of `size` words, as hashes in ascending order.

    With fewer words, the whole sequence is the only shingle; without words there is none.
    """
    if not words.size:
        return words
    size = min(size, words.size)
    runs = np.zeros(words.size - size + 1, np.uint64)
    for offset in range(size):
        runs = mix(runs * GOLDEN + words[offset : words.size - size + 1 + offset] + np.uint64(1))
    return np.unique(runs)


def bit_set(values: DataFrame, column: str, bits: int) -> np.ndarray:
    """One bit per possible value of the low `bits` bits of a long column.

    The result has `2^bits / 8` bytes, however many rows there are.
    """
    value = F.col(column).bitwiseAND(F.lit((1 << bits) - 1)) + 1
    parts = (
        values.select(
            F.bitmap_bucket_number(value).alias("part"), F.bitmap_bit_position(value).alias("at")
        )
        .groupBy("part")
        .agg(F.bitmap_construct_agg("at").alias("bits"))
    )
    out = np.zeros(max(1 << bits, 1 << 15) // 8, np.uint8)
    for row in parts.toLocalIterator():
        start = (row.part - 1) * 4096
        out[start : start + 4096] = np.frombuffer(row.bits, np.uint8)
    return out


def in_bit_set(bit_table: np.ndarray, values: np.ndarray, bits: int) -> np.ndarray:
    """Whether the bit of each value is set: never false for a value that was put in."""
    low = values.astype(np.uint64) & np.uint64((1 << bits) - 1)
    byte = bit_table[(low >> np.uint64(3)).astype(np.int64)]
    return (byte >> (low & np.uint64(7)).astype(np.uint8)) & 1 == 1
