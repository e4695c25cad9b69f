"""Live refresh as a Structured Streaming job.

Responses are read as they land, and `foreachBatch` applies them as live syncs: one for each UTC
day of landing, days ascending, with the day's latest landing time as the instant that decides
which events are live.  The result depends neither on how the rows of a day are cut into files
nor on how they fall into micro-batches:

* rows are kept by landing day beside the tables;
* the tables are remembered as they were before the last day, and before the days that a
  micro-batch brought with it;
* a micro-batch with rows of a day goes back to the state before it and applies the whole day
  again, and the days after it, if there are any.

Days that are applied together take one pass per live day of an event (see `live_days`), so a long
backlog takes hardly longer than a single event.

So a match that lands before its roster gets its teams as soon as the roster lands that day.  All
of this appears in one version of the warehouse: a reader sees a micro-batch whole or not at all,
and a replay after a failure ends with the same tables.  If another job has written the tables in
between, its rows stay, and days start anew from there.

A response that was fetched before the one whose token is stored for its endpoint is ignored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.columns import utc_date
from pitwall.plans.inputs import read_responses_stream
from pitwall.plans.sync import STEPS_EVENTS
from pitwall.schemas import EVENT_KINDS, KIND_TABLES, RESPONSES_DDL, TABLES
from pitwall.session import new_work_dir
from pitwall.sources.feed import RESPONSE_COLUMNS, responses_of_kind
from pitwall.sources.tables import Warehouse, import_tables, names_in
from pitwall.streaming.live_days import sync_days

LIVE_INTERVAL = "7 minutes"
LIVE_TABLES = [t for kind in STEPS_EVENTS for t in KIND_TABLES[kind]] + ["etags"]
# The note beside the tables that holds the landing days.
DAYS = "landing_days"


def keep_by_day(batch: DataFrame, folder: str) -> dict[str, dict]:
    """Write the usable event responses of a batch by landing day.

    Returns per day (as text) the latest landing time of any row, in microseconds (`latest`),
    and the folders of its rows (`rows`).
    """
    day = utc_date(F.col("landed_at")).cast("string").alias("day")
    ok = responses_of_kind(batch.filter(F.col("status") == 200), EVENT_KINDS)
    ok.select(*RESPONSE_COLUMNS, day).hint("rebalance", "day").write.partitionBy("day").parquet(folder)
    latest = batch.groupBy(day).agg(F.unix_micros(F.max("landed_at")).alias("latest")).collect()
    written = names_in(batch.sparkSession, folder)
    return {
        row.day: {
            "latest": row.latest,
            "rows": [f"{folder}/day={row.day}"] if f"day={row.day}" in written else [],
        }
        for row in latest
    }


def apply_live_batch(spark: SparkSession, batch: DataFrame, warehouse: Warehouse) -> None:
    """Apply landed responses, together with all rows that landed on the same days before.

    Days on which no event is live change nothing.
    """
    landed = keep_by_day(batch, f"{warehouse.root}/_landed/{uuid.uuid4().hex}")
    if not landed:
        return
    with warehouse.one_commit():
        note = warehouse.state["notes"].get(DAYS)
        days = note["days"] if note and warehouse.is_at(note["after"]) else {}
        first = min(landed)
        applied = min((day for day in days if day >= first), default=None)
        if applied:
            # Days that were applied together have one state before them.
            before = days[applied]["before"]
            warehouse.go_back(before)
            first = min(first, *(day for day in days if days[day]["before"] == before))
        for day, new in landed.items():
            known = days.setdefault(day, {"latest": new["latest"], "rows": []})
            known["latest"] = max(known["latest"], new["latest"])
            known["rows"] = known["rows"] + new["rows"]
        again = sorted(day for day in days if day >= first)
        # More rows of the last day are likely to land, so it can be applied again on its own.
        for together in (again[:-1], again[-1:]):
            before = warehouse.mark()
            for day in together:
                days[day]["before"] = before
            folders = [folder for day in together for folder in days[day]["rows"]]
            if folders:
                rows = spark.read.schema(RESPONSES_DDL).parquet(*folders)
                sync_days(spark, rows, {day: days[day]["latest"] for day in together}, warehouse)
        warehouse.note(DAYS, {"days": days, "after": warehouse.mark()})
    warehouse.remove_replaced()


def start_live_stream(
    spark: SparkSession,
    landing: str,
    warehouse: Warehouse,
    checkpoint_dir: str,
    available_now: bool = False,
):
    """Start the stream over a landing folder; returns the `StreamingQuery`.

    With `available_now` every file present is consumed and the query stops; otherwise a
    micro-batch takes all that has landed every seven minutes.
    """
    writer = (
        read_responses_stream(spark, landing)
        .writeStream.foreachBatch(lambda df, _epoch: apply_live_batch(spark, df, warehouse))
        .option("checkpointLocation", checkpoint_dir)
        .queryName("live_sync_stream")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=LIVE_INTERVAL
    )
    return writer.start()


def live_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed feed of a data folder; one row per table with its final row count."""
    root = new_work_dir(spark, "live-stream")
    warehouse = Warehouse(spark, f"{root}/warehouse")
    import_tables(spark, data_dir, warehouse, [t for t in TABLES if t != "event_districts"])
    # A pattern: the feed may be one file or a folder, and a stream source takes only folders.
    feed = f"{data_dir.rstrip('/')}/{{responses}}.parquet"
    start_live_stream(
        spark, feed, warehouse, f"{root}/checkpoint", available_now=True
    ).awaitTermination()
    rows = [(t, warehouse.count(t)) for t in LIVE_TABLES]
    return spark.createDataFrame(rows, "table_name STRING, rows_after BIGINT")
