"""The corpus pipeline on a small made-up corpus."""

from rows import ODD, prose


def test_stages_take_effect(spark, tmp_path):
    import corpus_pipeline

    good, item = [prose(i, 150) for i in range(200, 212)], prose(300, 40)
    texts = [*good, good[0], f"{good[1]} end", "#### $$$$ " * 80, f"{prose(301, 90)} {item}", *ODD[:4]]
    docs = spark.createDataFrame(
        [(i, t, "en", "src", len(t or "")) for i, t in enumerate(texts)],
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        "quality rules",
        "language identification",
        "near-duplicates",
        "benchmark decontamination",
        "token ids",
    ]
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in found) == list(range(12))
    assert all(r.restored and r.n_pieces == len(r.ids) for r in found)

    empty = tmp_path / "empty"
    docs.limit(0).write.parquet(str(empty / "documents.parquet"))
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(str(empty / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(empty)).collect() == []
