"""Corpus preparation: from raw documents to token ids in five stages.

Each stage takes (spark, docs, folder) and returns what it keeps, with the columns it got; the
last returns token ids.  `run` writes every stage to the shared work folder and reads it again,
so a lost executor costs at most one stage's tasks, and no plan spans two stages.

Null and empty texts fail the quality rules and end there.  Rows without an id pass through the
stages like others.  An empty table gives an empty result with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pitwall.llm import (
    decontamination,
    language_id,
    near_duplicates,
    quality_rules,
    sentencepiece_lattice,
)
from pitwall.llm.components import saved
from pitwall.llm.queries import piece_model, read


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass every rule of the current quality policy."""
    return quality_rules.ledger(docs).where(quality_rules.passes()).select("doc.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents written in one of the corpus's languages, as learned from its labels."""
    models = language_id.train(docs.select("text", "lang"))
    return language_id.identify(docs, models).where("accepted").select("doc.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: similarity 0.8 on five-word shingles."""
    return near_duplicates.without_near_duplicates(docs, shingle_words=5, threshold=80)


def remove_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark.

    Benchmark texts of fewer than five words are everyday phrases and remove nothing.
    """
    return decontamination.without_overlaps(docs, read(spark, folder, "benchmark"), least_words=5)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, with its id, language and source."""
    encoded = sentencepiece_lattice.encode(
        docs, piece_model(), carry=["doc_id", "lang", "source"]
    )
    return encoded.select("doc.*", F.size("ids").alias("n_pieces"), "ids", "restored")


STAGES = [
    ("quality rules", keep_good_quality),
    ("language identification", keep_known_languages),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_texts),
    ("token ids", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the `documents` table of a data folder."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
