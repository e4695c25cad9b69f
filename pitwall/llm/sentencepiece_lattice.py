"""SentencePiece encoding and decoding over a lattice of pieces.

The different words of a batch of texts are encoded once each:

1. every substring of a word, up to the longest piece, is taken as a hash;
2. the hashes are joined to the piece table, which leaves the edges of the word's lattice;
3. the edges are grouped by word and by where they end;
4. a fold over the end positions keeps the cheapest path to each (Viterbi).

All four steps run on arrays that hold many words at a time.  Long runs without a space are rare
in some languages and the rule in others; they are folded one by one, in windows of bounded size.  A document's pieces are then
those of its words.  Nothing is shuffled: a task needs only its own texts and the piece table.

A model of the unigram kind scores its pieces by log probability.  A model of the BPE kind has
ranks only; there the path with the fewest pieces wins, then the one with the lowest sum of
ranks.  Characters without a piece are written as the bytes of their UTF-8 form, and so is the sign
that marks spaces where a text holds it itself.  Decoding gives back every text exactly.

Null and empty texts have no pieces and decode to the empty text.  A word without spaces may
have any length.  An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pitwall.llm.shingles import GOLDEN, in_bit_set, mix
from pitwall.llm.texts import map_texts

SPACE = "▁"
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
FILTER_BITS = 22
BLOCK_CHARS = 1 << 18
# Blocks of fewer words than this are folded word by word, in windows of so many characters.
FEW_WORDS, WINDOW = 64, 1 << 14
# A piece of a BPE model costs this much, plus its rank.
PIECE_COST = 1 << 24


def as_bytes(text: str) -> str:
    """UTF-8 bytes as characters that no text can hold (halves of surrogate pairs)."""
    return "".join(chr(0xDC00 + b) for b in text.encode("utf-8", "replace"))


def codes_of(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)


def substrings(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash of the `size` characters from each row on (one word per column)."""
    rows = len(codes) - size + 1
    value = np.full(codes[:rows].shape, size, np.uint64)
    for offset in range(size):
        value = value * GOLDEN + codes[offset : offset + rows] + np.uint64(1)
    return mix(value)


def gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Parts of an array, one after the other."""
    before = np.cumsum(sizes) - sizes
    return flat[np.arange(sizes.sum()) + np.repeat(starts - before, sizes)]


@dataclass
class PieceTable:
    """Pieces by hash, with their ids and costs, and the bytes of every id."""

    longest: int
    characters: set[str]
    hashes: np.ndarray
    ids: np.ndarray
    costs: np.ndarray
    known: np.ndarray
    spelled: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def load(cls, path: str) -> PieceTable:
        """The pieces of a SentencePiece model file."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        of_bytes = [i for i in every if model.is_byte(i)]
        special = {i for i in every if model.is_control(i) or model.is_unknown(i)}
        pieces = {model.id_to_piece(i): i for i in every if i not in special.union(of_bytes)}
        scores = np.array([model.get_score(i) for i in pieces.values()])
        by_rank = bool((scores == np.round(scores)).all())
        costs = PIECE_COST + np.arange(len(pieces), dtype=float) if by_rank else -scores
        spelled = [b""] * len(every)
        for piece, i in pieces.items():
            spelled[i] = piece.replace(SPACE, " ").encode()
        for value, i in enumerate(of_bytes):
            spelled[i] = bytes([value])
            pieces[chr(0xDC00 + value)] = i
        costs = np.r_[costs, np.full(len(of_bytes), costs.max() + 1)]
        hashes = np.concatenate([substrings(codes_of(p), len(p)) for p in pieces])
        order = np.argsort(hashes)
        known = np.zeros(1 << FILTER_BITS, bool)
        known[(hashes & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)] = True
        sizes = np.array(list(map(len, spelled)))
        return cls(
            max(map(len, pieces)),
            {p for p in pieces if len(p) == 1} - {SPACE} | {" "},
            hashes[order],
            np.array(list(pieces.values()), np.int32)[order],
            costs[order],
            np.packbits(known, bitorder="little"),
            np.frombuffer(b"".join(spelled), np.uint8),
            np.cumsum(sizes) - sizes,
            sizes,
        )

    def join(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cost (infinite without a piece) and id of the piece with each hash."""
        cost, ids = np.full(hashes.size, np.inf), np.full(hashes.size, -1, np.int32)
        maybe = np.flatnonzero(in_bit_set(self.known, hashes.ravel(), FILTER_BITS))
        asked = hashes.ravel()[maybe]
        at = np.minimum(np.searchsorted(self.hashes, asked), self.hashes.size - 1)
        maybe, at = maybe[self.hashes[at] == asked], at[self.hashes[at] == asked]
        cost[maybe], ids[maybe] = self.costs[at], self.ids[at]
        return cost.reshape(hashes.shape), ids.reshape(hashes.shape)

    def encode_block(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of words of similar length, one after the other, and their numbers."""
        length, n = max(map(len, words)), len(words)
        codes = np.ascontiguousarray(codes_of("".join(w.ljust(length) for w in words)).reshape(n, -1).T)
        edges = [self.join(substrings(codes, k)) for k in range(1, min(self.longest, length) + 1)]
        cost = np.zeros((length + 1, n))
        last, piece = np.ones((length + 1, n), np.int64), np.full((length + 1, n), -1, np.int32)
        for end in range(1, length + 1):
            best = np.full(n, np.inf)
            for size in range(1, min(end, self.longest) + 1):
                own, ids = (x[end - size] for x in edges[size - 1])
                total = cost[end - size] + own
                better = total < best
                np.copyto(best, total, where=better)
                np.copyto(last[end], size, where=better)
                np.copyto(piece[end], ids, where=better)
            cost[end] = best
        path = np.full((length + 1, n), -1, np.int32)
        word, end = np.arange(n), np.array(list(map(len, words)))
        while word.size:
            path[end, word] = piece[end, word]
            end = end - last[end, word]
            word, end = word[end > 0], end[end > 0]
        path = path.T
        return path[path >= 0], (path >= 0).sum(axis=1)

    def encode_run(self, word: str) -> list[int]:
        """Piece ids of one word of any length, at a cost in proportion to it."""
        codes = codes_of(word)[:, None]
        cost, last, piece = [0.0], [0], [0]
        for start in range(0, len(codes), WINDOW):
            # the edges that end in this window, by end and size
            first = max(start - self.longest + 1, 0)
            part = codes[first : start + WINDOW]
            found = []
            for size in range(1, min(self.longest, len(part)) + 1):
                own, ids = (x[:, 0] for x in self.join(substrings(part, size)))
                at = np.flatnonzero(np.isfinite(own))
                at = at[first + at + size > start]
                found.append((first + at + size, np.full(at.size, size), own[at], ids[at]))
            ends, sizes, costs, ids = (np.concatenate(x) for x in zip(*found))
            order = np.lexsort((sizes, ends))
            for end, size, own, i in zip(*(x[order].tolist() for x in (ends, sizes, costs, ids))):
                total = cost[end - size] + own
                if end == len(cost):
                    cost.append(total)
                    last.append(size)
                    piece.append(i)
                elif total < cost[end]:
                    cost[end], last[end], piece[end] = total, size, i
        path, end = [], len(codes)
        while end > 0:
            path.append(piece[end])
            end -= last[end]
        return path[::-1]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of the texts, one after the other, and their numbers."""
        number: defaultdict[str, int] = defaultdict()
        number.default_factory = number.__len__  # the next free number
        cut = [np.array([*map(number.__getitem__, self.words(t))], np.int64) for t in texts]
        ids, starts, sizes = [np.zeros(0, np.int32)], np.zeros(len(number), np.int64), np.zeros(len(number), np.int64)
        at = 0
        for block, rows in blocks_of_words(list(number)):
            if len(block) < FEW_WORDS:
                runs = [self.encode_run(word) for word in block]
                found, n = np.array([*chain(*runs)], np.int32), np.array([*map(len, runs)])
            else:
                found, n = self.encode_block(block)
            ids.append(found)
            starts[rows], sizes[rows] = at + np.cumsum(n) - n, n
            at += found.size
        words = np.concatenate([np.zeros(0, np.int64), *cut])
        ends = np.cumsum(np.r_[0, sizes[words]])[np.cumsum([0, *map(len, cut)])]
        return gather(np.concatenate(ids), starts[words], sizes[words]), np.diff(ends)

    def words(self, text: str | None) -> list[str]:
        """A text in parts that no piece crosses; every character in them has a piece."""
        if not text:
            return []
        for unknown in set(text) - self.characters:
            text = text.replace(unknown, as_bytes(unknown))
        return WORDS.findall(SPACE + text.replace(" ", SPACE))

    def decode(self, ids: np.ndarray, sizes: np.ndarray) -> list[str]:
        """The texts of piece ids, one after the other, given the number of ids of each."""
        data = gather(self.spelled, self.starts[ids], self.sizes[ids]).tobytes()
        ends = np.cumsum(np.r_[0, self.sizes[ids]])[np.cumsum(np.r_[0, sizes])].tolist()
        return [data[a + 1 : b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]


def blocks_of_words(words: list[str]) -> Iterator[tuple[list[str], list[int]]]:
    """Words and their positions, in blocks of similar lengths and bounded size."""
    order = sorted(range(len(words)), key=lambda i: len(words[i]))
    at = 0
    while at < len(order):
        longest = len(words[order[at]]) * 9 // 8
        end = at + 1
        while end < len(order) and len(words[order[end]]) <= longest and (end - at) * longest < BLOCK_CHARS:
            end += 1
        yield [words[i] for i in order[at:end]], order[at:end]
        at = end


def encode(
    df: DataFrame, model_path: str, *, text: str = "text", carry: Iterable[str] | None = None
) -> DataFrame:
    """`ids` of each whole text and `restored`: whether they decode to it exactly."""
    shared = df.sparkSession.sparkContext.broadcast(PieceTable.load(model_path))

    def compute(texts):
        table = shared.value
        ids, sizes = table.encode(texts)
        restored = [a == (b or "") for a, b in zip(table.decode(ids, sizes), texts)]
        offsets = np.cumsum(np.r_[0, sizes]).astype(np.int32)
        return {"ids": pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids)), "restored": restored}

    # The more texts at once, the fewer words are encoded again.
    fields = [("ids", "array<int>"), ("restored", "boolean")]
    return map_texts(df, fields, compute, text=text, carry=carry, at_once=6000)


def decode(
    df: DataFrame, model_path: str, *, ids: str = "ids", carry: Iterable[str] | None = None
) -> DataFrame:
    """`text` of each row's piece ids (null: empty)."""
    shared = df.sparkSession.sparkContext.broadcast(PieceTable.load(model_path))

    def compute(rows):
        flat = np.array([i for row in rows for i in row or ()], np.int64)
        return {"text": shared.value.decode(flat, np.array([len(row or ()) for row in rows]))}

    return map_texts(df, [("text", "string")], compute, text=ids, carry=carry)
