"""Decontamination: passages with replaced words are found, clean texts stay."""

from pitwall.llm import decontamination
from rows import ODD, documents, prose


def benchmark(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def test_passages_with_replaced_words(spark):
    item, other = prose(70, 40), prose(71, 12)
    words = item.split()
    changed = [w if i % 9 else "replaced" for i, w in enumerate(words)]
    texts = [
        f"{prose(80, 50)} {item} {prose(81, 50)}",
        f"{prose(82, 50)} {' '.join(changed).upper()}",
        " ".join(words[5:25]),
        " ".join(words[5:12]),
        f"{prose(83, 60)} {other}",
        prose(84, 300),
        *ODD,
    ]
    docs = documents(spark, texts, overlaps="clash")
    items = benchmark(spark, item, other, None, "", "too short")
    found = decontamination.find_overlaps(docs, items).collect()
    assert sorted((r.doc.doc_id, r.item) for r in found) == [(0, 0), (1, 0), (2, 0), (4, 1)]
    whole = next(r for r in found if r.doc.doc_id == 0)
    assert (whole.first_word, whole.n_words, whole.n_equal) == (50, 40, 40)
    assert decontamination.find_overlaps(docs, items, least_words=13).where("item = 1").count() == 0
    left = decontamination.without_overlaps(docs, items)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [3, *range(5, len(texts))]


def test_every_stretch_with_three_replaced_words_is_found():
    """All places of three replaced words in a text of 16."""
    from itertools import combinations

    words = [f"word{i}" for i in range(16)]
    index = decontamination.BenchmarkIndex.build([7], [" ".join(words)])
    for places in combinations(range(16), 3):
        text = " ".join("x" if i in places else w for i, w in enumerate(words))
        assert [hit["item"] for hit in index.overlaps(text)] == [7]


def test_short_texts_with_every_allowed_replacement():
    """Texts of 1 to 15 words, inside a longer one, with any fifth of their words replaced."""
    from itertools import combinations

    for n in range(1, 16):
        words = [f"word{i}" for i in range(n)]
        index = decontamination.BenchmarkIndex.build([n], [" ".join(words)])
        for replaced in range(n // 5 + 2):
            for places in combinations(range(n), replaced):
                text = "a b " + " ".join("x" if i in places else w for i, w in enumerate(words)) + " c"
                assert [hit["item"] for hit in index.overlaps(text)] == [n] * (replaced <= n // 5), text


def test_blocks_of_the_benchmark_give_the_same(spark, monkeypatch):
    items = [prose(i, 30) for i in range(90, 100)]
    docs = documents(spark, [f"{prose(1, 20)} {t}" for t in items])
    monkeypatch.setattr(decontamination, "INDEX_CHARS", 900)
    found = decontamination.find_overlaps(docs, benchmark(spark, *items)).collect()
    assert sorted((r.doc.doc_id, r.item) for r in found) == [(i, i) for i in range(10)]


def test_empty_tables(spark):
    docs = documents(spark, [prose(1, 50)])
    assert decontamination.find_overlaps(docs, benchmark(spark, "a").limit(0)).collect() == []
    assert decontamination.without_overlaps(docs, benchmark(spark, "a").limit(0)).count() == 1
    assert decontamination.find_overlaps(docs.limit(0), benchmark(spark, prose(1, 50))).collect() == []
