"""Scans of parsed bodies: one row per JSON array element, keeping where it came from.

Every output row carries the provenance columns `endpoint`, `fetched_at`, `etag`, `param`
(the page, year or event key of the request) and `pos` (0-based position in the body).
Array order carries meaning (pick order, default alliance names), so positions are taken
before any filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROVENANCE = ["endpoint", "fetched_at", "etag", "param"]


def scan_records(usable: DataFrame) -> DataFrame:
    """One row per element of array-of-object bodies: provenance, `pos`, `e` (the struct).

    A null body or `[]` gives no rows.
    """
    return usable.select(*PROVENANCE, F.posexplode("doc").alias("pos", "e"))


def scan_keys(usable: DataFrame) -> DataFrame:
    """One row per element of an array-of-string body: provenance, `pos`, `team_key`."""
    return usable.select(*PROVENANCE, F.posexplode("doc").alias("pos", "team_key"))


def scan_envelope_header(usable: DataFrame) -> DataFrame:
    """The header of each non-null rankings document: provenance and its two label lists."""
    return usable.filter(F.col("doc").isNotNull()).select(
        *PROVENANCE,
        F.col("doc.extra_stats_info").alias("extra_stats_info"),
        F.col("doc.sort_order_info").alias("sort_order_info"),
    )


def scan_envelope_details(usable: DataFrame) -> DataFrame:
    """The standings of each rankings document: provenance, `pos`, `e` (one standing)."""
    return usable.select(*PROVENANCE, F.posexplode("doc.rankings").alias("pos", "e"))


def element_json(elements: DataFrame) -> DataFrame:
    """Re-encode each scanned element as compact JSON of its declared fields.

    Every declared field is written, null ones included; undeclared fields are gone.
    """
    text = F.to_json(F.col("e"), {"ignoreNullFields": "false"})
    return elements.select("endpoint", "fetched_at", "pos", text.alias("element_json"))
