"""Piece encoding: exact round trip, and the cheapest path against all segmentations."""

import os
import random
from functools import cache

import pytest

from pitwall.llm import sentencepiece_lattice as lattice
from rows import ODD, documents

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def table():
    return lattice.PieceTable.load(MODEL)


def test_fewest_pieces_then_lowest_ranks(table):
    """Every word against a search over all ways to cut it."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=MODEL)
    pieces = {model.id_to_piece(i): i for i in range(259, model.get_piece_size())}

    @cache
    def best(text):
        if not text:
            return 0, 0
        cuts = [(best(text[:i]), pieces.get(text[i:])) for i in range(len(text))]
        return min((n + 1, rank + i) for (n, rank), i in cuts if i is not None)

    words = "thtionhe understanding straßenbahn ouvrière Internationalization abcabcabc".split()
    ids, sizes = table.encode(words)
    at = 0
    for word, size in zip(words, sizes):
        own = ids[at : at + size]
        at += size
        assert (size, own.sum()) == best(lattice.SPACE + word)


def test_long_runs_are_cut_like_other_words(table, monkeypatch):
    """Word by word, in windows of a few characters, against many words at a time."""
    rng = random.Random(1)
    words = ["".join(rng.choices("thequickbrownaaaé日本0", k=rng.randint(1, 90))) for _ in range(300)]
    many = table.encode(words)
    monkeypatch.setattr(lattice, "FEW_WORDS", 10**9)
    monkeypatch.setattr(lattice, "WINDOW", 7)
    single = table.encode(words)
    assert all((a == b).all() for a, b in zip(many, single))


def test_texts_come_back_exactly(spark, table):
    texts = [*ODD, "  a  b\n\tc ", "▁ ▁▁x", "日本語 𝔘 😀 ①", "\x00�￿", "wörter ohne ende " * 9]
    coded = lattice.encode(documents(spark, texts, ids="clash"), MODEL)
    rows = coded.orderBy("doc.doc_id").collect()
    assert all(r.restored for r in rows) and [len(r.ids) for r in rows[:2]] == [0, 0]
    back = lattice.decode(coded, MODEL).orderBy("doc.doc.doc_id").collect()
    assert [r.text for r in back] == [t or "" for t in texts]


def test_empty_table(spark):
    assert lattice.encode(documents(spark, ["x"]).limit(0), MODEL).collect() == []
