"""Operators applied to the tables of a data folder, one function per job.

Each takes (spark, folder), reads whole tables and returns one row per input row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pitwall.llm import (
    decontamination,
    language_id,
    licenses,
    near_duplicates,
    quality_classifier,
    quality_rules,
    secret_scan,
    sentencepiece_lattice,
    toxicity,
    warc,
)
from pitwall.llm.components import saved
from pitwall.session import new_work_dir


PIECES = "piece_bpe_32k.model"


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECES)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def small(rows: DataFrame, at_most: int = 2_000_000) -> DataFrame:
    """Narrow rows marked for broadcast if they are few; else the table as it is."""
    return F.broadcast(rows) if rows.count() <= at_most else rows


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to a fold, dealt by the checksum of its key."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))


def language_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from the labelled four fifths."""
    docs = read(spark, folder, "documents")
    held_out = in_fold("doc_id", 5, 0)
    models = language_id.train(docs.where(~held_out).select("text", "lang"))
    return language_id.identify(docs, models, carry=["doc_id"]).select(
        "doc.doc_id",
        in_fold("doc.doc_id", 5, 0).alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "accepted",
    )


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rule measurements of each document, its failed rules and the current verdict."""
    entries = quality_rules.ledger(read(spark, folder, "documents"), carry=["doc_id"])
    return quality_rules.apply_policy(entries).select(
        "doc.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.passes("base")).alias("base_failed"),
        "kept",
        "failures",
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Component of near-duplicates of each document, on pairs of words."""
    docs = read(spark, folder, "documents")
    return near_duplicates.near_duplicates(docs, shingle_words=2, threshold=80)


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark passage, one row per document and benchmark text."""
    found = decontamination.find_overlaps(
        read(spark, folder, "documents"), read(spark, folder, "benchmark"), carry=["doc_id"]
    )
    return found.select(
        "doc.doc_id", F.col("item").alias("item_id"), "first_word", "n_words", "n_equal"
    )


def pieces_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of each document, and whether they decode to its exact text."""
    docs = read(spark, folder, "documents")
    return sentencepiece_lattice.encode(docs, piece_model(), carry=["doc_id"]).select(
        "doc.doc_id", F.size("ids").alias("n_pieces"), "ids", "restored"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learned from the labelled three quarters."""
    docs = quality_classifier.statistics(read(spark, folder, "documents"), carry=["doc_id"])
    docs = saved(docs.select("doc.doc_id", "statistics"), "statistics")
    labels = read(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality_classifier.fit(docs.where(~in_fold("doc_id", 4, 2)).join(labels, "doc_id"))
    return quality_classifier.score(docs, model).select(
        "doc_id",
        in_fold("doc_id", 4, 2).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document, with weights learned from the labelled four fifths."""
    docs = read(spark, folder, "documents")
    labels = read(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label"))
    labels = labels.where(~in_fold("doc_id", 5, 0) & F.col("label").isNotNull())
    insults = toxicity.learn_insults(docs.join(small(labels), "doc_id"))
    docs = toxicity.patterns(docs, insults, carry=["doc_id"])
    docs = saved(docs.select("doc.doc_id", "patterns"), "patterns")
    weights = toxicity.fit(docs.join(labels, "doc_id"))
    return docs.select(
        "doc_id",
        in_fold("doc_id", 5, 0).alias("held_out"),
        toxicity.score(weights).alias("score"),
        (toxicity.score(weights) >= 0.5).cast("int").alias("predicted"),
        "patterns",
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Payload size and digest of each page, read back from archives written with all pages."""
    path = new_work_dir(spark, "archive")
    warc.write_archive(read(spark, folder, "pages"), path)
    return (
        warc.read_archive(spark, path, with_data=False)
        .where("last")
        .select(
            F.col("record").cast("long").alias("page_id"),
            F.col("bytes").alias("payload_bytes"),
            F.col("sha1").alias("payload_digest"),
            F.col("type").alias("record_type"),
            F.col("refers_to").cast("long").alias("refers_to"),
            (F.col("chunk") + 1).alias("n_chunks"),
        )
    )


def licenses_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """License notices of each document: places of the fixed phrases, and all labels."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return licenses.find_licenses(docs).select(
        "doc.doc_id",
        "n_words",
        F.col("n_phrases").alias("n_base"),
        "first_word",
        "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def secrets_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document: counts of the fixed forms, a digest of them, and all spans."""
    found = secret_scan.scan_secrets(read(spark, folder, "documents"), carry=["doc_id"])
    forms = secret_scan.LEAST

    def spans(secrets: Column) -> Column:
        one = F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
        return F.array_join(one, ",")

    fixed = F.filter("secrets", lambda s: s["kind"].isin(*forms))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
        for kind in forms
    ]
    return found.select(
        "doc.doc_id",
        *counts,
        F.sha2(spans(fixed), 256).alias("base_sha256"),
        spans(F.col("secrets")).alias("spans"),
    )
