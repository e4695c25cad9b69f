"""Watching the feed: spans without a usable response, and how late results arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.schemas import ENDPOINT_TEMPLATES, EVENT_KINDS

# The live refresh interval, and the width of the time buckets that split a busy endpoint.
INTERVAL_SECONDS = 420
BUCKET_MICROS = 3600 * 1_000_000


def start_of_day(date: Column, zone: str) -> Column:
    """The instant at which a date begins in a zone, in microseconds; no zone means UTC."""
    z = F.coalesce(F.nullif(F.col(zone), F.lit("")), F.lit("UTC"))
    midnight = F.timestamp_seconds(F.unix_date(date).cast("long") * 86_400)
    return F.unix_micros(F.to_utc_timestamp(midnight, z))


def live_time(events: DataFrame, first: int, last: int) -> DataFrame:
    """(endpoint, start, end) of each event's endpoints: its live time within the feed's time.

    An event is live from the day before it starts to the day after it ends, in its own zone.
    """
    start = start_of_day(F.date_sub("start_date", 1), "timezone")
    end = start_of_day(F.date_add("end_date", 2), "timezone")
    paths = [F.format_string(ENDPOINT_TEMPLATES[k].replace("{}", "%s"), "key") for k in EVENT_KINDS]
    return events.select(
        F.explode(F.array(*paths)).alias("endpoint"),
        F.greatest(start, F.lit(first)).alias("start"),
        F.least(end, F.lit(last)).alias("end"),
    ).filter("start < end")


def feed_gaps(fetches: DataFrame, live: DataFrame) -> DataFrame:
    """Spans of live time over seven minutes without a usable response, longest first.

    `fetches` has endpoint, `at` (fetch time in microseconds), `usable` and `unchanged`, repeats
    removed.  The usable responses around each fetch are found in two steps, within an hour and
    over the hours before and after, so that a busy endpoint is spread over many tasks.
    """
    zero = F.lit(0).alias("unchanged"), F.lit(0).alias("failed")
    ends = live.select("endpoint", F.explode(F.array("start", "end")).alias("at"), F.lit(True).alias("usable"), *zero)
    rows = fetches.join(live, "endpoint").filter(F.col("at").between(F.col("start"), F.col("end")))
    rows = rows.select(
        "endpoint",
        "at",
        "usable",
        F.col("unchanged").cast("int").alias("unchanged"),
        (~F.col("usable") & ~F.col("unchanged")).cast("int").alias("failed"),
    ).unionByName(ends)
    rows = rows.withColumns(
        {"bucket": F.floor(F.col("at") / BUCKET_MICROS), "point": F.when(F.col("usable"), F.col("at"))}
    )
    inside = Window.partitionBy("endpoint", "bucket").orderBy("at")
    hours = Window.partitionBy("endpoint").orderBy("bucket")
    around = (
        rows.groupBy("endpoint", "bucket")
        .agg(F.min("point").alias("first"), F.max("point").alias("last"))
        .select(
            "endpoint",
            "bucket",
            F.max("last").over(hours.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
            F.min("first").over(hours.rowsBetween(1, Window.unboundedFollowing)).alias("after"),
        )
    )
    own_start = F.max("point").over(inside.rangeBetween(Window.unboundedPreceding, 0))
    own_end = F.min("point").over(inside.rangeBetween(1, Window.unboundedFollowing))
    gaps = (
        rows.withColumns({"own_start": own_start, "own_end": own_end})
        .join(around, ["endpoint", "bucket"])
        .groupBy(
            "endpoint",
            F.coalesce("own_start", "before").alias("from"),
            F.coalesce("own_end", "after").alias("to"),
        )
        .agg(F.sum("unchanged").alias("n_unchanged"), F.sum("failed").alias("n_failed"))
        .withColumn("seconds", (F.col("to") - F.col("from")) / 1_000_000)
        .filter(F.col("seconds") > INTERVAL_SECONDS)
    )
    longest = Window.partitionBy("endpoint").orderBy(F.desc("seconds"), "from")
    return gaps.select(
        "endpoint",
        F.row_number().over(longest).alias("gap_rank"),
        F.timestamp_micros("from").alias("gap_start"),
        F.timestamp_micros("to").alias("gap_end"),
        "seconds",
        "n_unchanged",
        "n_failed",
    )


def result_latency(usable_matches: DataFrame) -> DataFrame:
    """Per event, how long results took from being posted to landing.

    Of a match listed twice in one body, the later element counts.  Results posted before the
    endpoint was first fetched were not awaited and are left out.
    """
    fetched = usable_matches.groupBy("endpoint").agg(F.min("fetched_at").alias("first_fetch"))
    keys = F.reverse(F.transform("doc", lambda m: m["key"]))
    last_listed = F.filter(
        "doc", lambda m, i: i + F.array_position(keys, m["key"]) == F.size("doc")
    )
    score = {side: F.col(f"m.alliances.{side}.score") for side in ("red", "blue")}
    shown = (
        usable_matches.select("endpoint", "param", "fetched_at", "landed_at", F.explode(last_listed).alias("m"))
        .filter((score["red"] != -1) & (score["blue"] != -1) & F.col("m.post_result_time").isNotNull())
        .groupBy("endpoint", F.col("param").alias("event_key"), F.col("m.key").alias("match_key"))
        .agg(
            F.min_by(
                F.struct("landed_at", F.timestamp_seconds("m.post_result_time").alias("posted")),
                F.struct("landed_at", "fetched_at"),
            ).alias("first")
        )
        .join(fetched, "endpoint")
        .filter(F.col("first_fetch") < F.col("first.posted"))
    )
    delay = (F.unix_micros("first.landed_at") - F.unix_micros("first.posted")) / 1_000_000
    return (
        shown.withColumn("delay", delay)
        .groupBy("event_key")
        .agg(
            F.count("*").alias("n_results"),
            F.count_if(F.col("delay") > INTERVAL_SECONDS).alias("n_late"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY delay)").alias("median_seconds"),
            F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY delay)").alias("p95_seconds"),
            F.min_by("match_key", F.struct(-F.col("delay"), "match_key")).alias("worst_match"),
        )
    )
