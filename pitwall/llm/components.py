"""Intermediate tables in the shared work folder, and connected components of a graph."""

from __future__ import annotations

from collections.abc import Callable
from types import TracebackType

from pyspark.sql import DataFrame, SparkSession, functions as F

from pitwall.session import new_work_dir
from pitwall.sources.tables import remove_own_folder


def write_and_reread(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """The table written to the shared work folder and read again: its lineage ends there."""
    return write_and_reread(df, new_work_dir(df.sparkSession, purpose))


class Scratch:
    """Saved tables that only one job needs: they are deleted when the `with` block ends."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = new_work_dir(spark, purpose)
        self.tables = 0

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, kind: type | None, error: BaseException | None, at: TracebackType | None) -> None:
        remove_own_folder(self.spark, self.folder)

    def save(self, df: DataFrame, purpose: str) -> DataFrame:
        self.tables += 1
        return write_and_reread(df, f"{self.folder}/{self.tables:04d}-{purpose}")


def components(
    links: DataFrame, save: Callable[[DataFrame, str], DataFrame] = saved
) -> DataFrame:
    """(node, component) for every node in links (a, b); the component is its smallest node.

    Every step lowers each node's label to the smallest among its neighbours and then to the
    label of that label, so long chains shrink by half.  Only a count reaches the driver.
    `save` writes an intermediate table and reads it back.
    """
    both = save(
        links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))),
        "links",
    )
    labels = save(
        both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")),
        "labels",
    )
    while True:
        near = (
            both.join(labels, both.b == labels.node)
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, "node").select(
            "node", F.least("component", "near").alias("lower"), "component"
        )
        above = labels.select(F.col("node").alias("lower"), F.col("component").alias("above"))
        step = lower.join(above, "lower").select(
            "node",
            F.least("lower", "above").alias("component"),
            (F.least("lower", "above") != F.col("component")).alias("changed"),
        )
        step = save(step, "labels")
        labels = step.select("node", "component")
        if step.where("changed").isEmpty():
            return labels
