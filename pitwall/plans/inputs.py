"""Reading a data folder: the landed feed and the stored tables, as `<folder>/<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from pitwall.operators.scope import as_of_column
from pitwall.schemas import RESPONSES_DDL, TABLES
from pitwall.sources.feed import read_responses
from pitwall.sources.tables import read_parquet

# Evaluation instant used when none is given, so that reports over a fixed data folder are
# reproducible.  Live runs pass the current time instead.
DEFAULT_AS_OF = "2026-03-14 18:00:00"


def as_of_or_default(as_of: str | None) -> Column:
    return as_of_column(as_of or DEFAULT_AS_OF)


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed feed of a data folder."""
    return read_responses(spark, f"{data_dir.rstrip('/')}/responses.parquet")


def stored(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A stored table of a data folder (columns plus audit stamps); absent reads as empty."""
    spec = TABLES[table]
    return read_parquet(
        spark, f"{data_dir.rstrip('/')}/{spec.folder}.parquet", spec.stored_schema
    )


def read_responses_stream(spark: SparkSession, landing: str) -> DataFrame:
    """Responses as a stream over the Parquet files of a landing folder."""
    return spark.readStream.schema(RESPONSES_DDL).parquet(landing)
