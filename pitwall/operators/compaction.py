"""Which landed responses a later rebuild of the tables still needs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.schemas import TABLES

_ID = ["endpoint", "fetched_at"]


def listed_keys(usable: DataFrame, tagged_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """One narrow row per thing that a response tells: `about`, `key`, endpoint and fetched_at.

    These are the primary keys of its rows, its endpoint, and its endpoint's token if it has one.
    """
    everything = {"ignoreNullFields": "false"}
    told = [
        rows.select(F.lit(t).alias("about"), F.to_json(F.struct(*TABLES[t].key), everything).alias("key"), *_ID)
        for t, rows in tagged_by_table.items()
    ]
    told.append(usable.select(F.lit("endpoint").alias("about"), F.col("endpoint").alias("key"), *_ID))
    told.append(
        usable.filter(F.col("etag").isNotNull())
        .select(F.lit("token").alias("about"), F.col("endpoint").alias("key"), *_ID)
    )
    return reduce(DataFrame.unionByName, told)


def needed_responses(
    usable: DataFrame,
    rejected: DataFrame,
    tagged_by_table: Mapping[str, DataFrame],
    keep: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    """The responses that are the newest to list some key, or the newest accepted ones to do so.

    `usable` has endpoint, fetched_at, landed_at and etag of every usable response; `rejected`
    names those that a load refuses.  Of responses fetched at one time, the one landed last is the
    newest, then the one with the greatest endpoint.  `n_current` counts the keys for which a
    response is the newest of all.  `keep(rows, name)` writes an intermediate result and reads it
    back.

    Each task reduces its rows to the latest fetch per key and endpoint before anything is joined,
    so a key costs little however often it is fetched.  Only endpoints whose latest fetch of a key
    is refused are searched again, for the latest accepted one.
    """
    refused = rejected.select(*_ID, F.lit(True).alias("refused")).distinct()
    judged = usable.groupBy(*_ID).agg(F.max("landed_at").alias("landed_at")).join(refused, _ID, "left")
    listed = listed_keys(usable, tagged_by_table)
    latest = keep(_latest_fetches(listed).join(judged, _ID), "latest-fetches")
    again = keep(latest.filter("refused").select("endpoint").distinct(), "refused-endpoints")
    accepted = _latest_fetches(
        listed.join(again, "endpoint", "left_semi").join(refused, _ID, "left_anti")
    ).join(judged, _ID)
    accepted = accepted.unionByName(latest.filter(F.col("refused").isNull()))
    newest = _newest_responses(latest, 1).unionByName(_newest_responses(accepted, 0))
    return newest.groupBy("r.endpoint", "r.fetched_at").agg(F.sum("current").alias("n_current"))


def _latest_fetches(listed: DataFrame) -> DataFrame:
    return listed.groupBy("about", "key", "endpoint").agg(F.max("fetched_at").alias("fetched_at"))


def _newest_responses(fetches: DataFrame, current: int) -> DataFrame:
    newest = F.max(F.struct("fetched_at", "landed_at", "endpoint")).alias("r")
    return fetches.groupBy("about", "key").agg(newest).select("r", F.lit(current).alias("current"))
