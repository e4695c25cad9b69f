"""Live syncs of several landing days at once, with the tables that one sync a day would leave.

What a live sync decides about an event depends on that event's own roster and tokens, and on
teams and events, which it never changes.  So only the days of one event need their order.  The
first turn applies the first live day of every event, the second turn the second one, and so on:
there are as many turns as the longest event has live days, not as many as days have landed.

Rosters and tokens are merged in each turn, as the next one needs them.  Two events may list the
same match, so all other rows are merged after the last turn, and the latest day wins.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import endpoint_param, utc_date
from pitwall.operators import changes as C
from pitwall.operators import scope as S
from pitwall.operators.merge import VERSION_ORDER, newest_per_key
from pitwall.plans.checks import Keeper
from pitwall.plans.sync import STEPS_EVENTS, SyncRun, touched_parts
from pitwall.schemas import EVENT_KINDS, RESPONSES_DDL, TABLES
from pitwall.sources.feed import responses_of_kind
from pitwall.sources.tables import Warehouse, names_in, remove_own_folder

_ID = ["endpoint", "fetched_at"]


def live_turns(spark: SparkSession, latest: dict[str, int], events: DataFrame) -> DataFrame:
    """The days on which each event is live, numbered per event: param, day, at, turn.

    `latest` has the latest landing time of each day, in microseconds; it is the instant `at`
    that decides which events are live.  `param` is the event key.
    """
    days = spark.createDataFrame(list(latest.items()), "day string, latest long")
    days = F.broadcast(days.select("day", F.timestamp_micros("latest").alias("at")))
    dated = events.select("key", "year", "start_date", "end_date", "timezone").crossJoin(days)
    live = dated.filter(S.is_live(F.col("at"))).select(F.col("key").alias("param"), "day", "at")
    order = Window.partitionBy("param").orderBy("day")
    return live.distinct().withColumn("turn", F.row_number().over(order))


@dataclass
class LiveTurn(SyncRun):
    """A live sync in which every event has a day of its own.

    `feed` holds the responses of these days only, `at` the instant of each event (`param`).
    """

    at: DataFrame | None = None
    # Accepted rows per table that wait for the last turn.
    waiting: dict[str, DataFrame] = field(default_factory=dict)

    def _in_scope(self, kind: str, ok: DataFrame) -> DataFrame:
        return ok

    def _write(
        self, tagged: dict[str, DataFrame], rejected: DataFrame, changed: DataFrame
    ) -> None:
        for table, rows in tagged.items():
            self.waiting[table] = rows.join(rejected, _ID, "left_anti").join(self.at, "param")
        pairs = self.waiting.pop("event_teams", None)
        if pairs is not None:
            pairs = newest_per_key(pairs, TABLES["event_teams"].key)
            self.warehouse.merge("event_teams", _stamped(pairs), None, insert_only=True)
        tokens = C.token_checkpoint(changed.join(rejected, _ID, "left_anti"))
        tokens = tokens.withColumn("param", endpoint_param("endpoint")).join(self.at, "param")
        self.warehouse.merge("etags", _stamped(tokens), None)


def _stamped(rows: DataFrame) -> DataFrame:
    return rows.withColumns({"created_at": F.col("at"), "updated_at": F.col("at")})


def latest_day_per_key(rows: DataFrame, table: str) -> DataFrame:
    """The row of the latest day per key, with the stamps that one merge a day would give."""
    key = list(TABLES[table].key)
    rest = [c for c in rows.columns if c not in key]
    newest = F.max_by(F.struct(*rest), F.struct("at", *VERSION_ORDER)).alias("row")
    found = rows.groupBy(*key).agg(newest, F.min("at").alias("created_at"))
    return found.select(*key, "row.*", "created_at", F.col("row.at").alias("updated_at"))


def sync_days(
    spark: SparkSession, rows: DataFrame, latest: dict[str, int], warehouse: Warehouse
) -> None:
    """Apply the landed responses `rows` of whole days; call it inside `one_commit`."""
    folder = f"{warehouse.root}/_runs/{uuid.uuid4().hex[:12]}"
    turns = Keeper(spark, folder)(live_turns(spark, latest, warehouse.read("events")), "turns")
    landed = responses_of_kind(rows, EVENT_KINDS).withColumn(
        "day", utc_date(F.col("landed_at")).cast("string")
    )
    landed = landed.join(turns.select("param", "day", "turn"), ["param", "day"])
    landed.drop("param", "day", "kind").write.partitionBy("turn").parquet(f"{folder}/landed")
    numbers = sorted(
        int(n.partition("=")[2]) for n in names_in(spark, f"{folder}/landed") if n.startswith("turn=")
    )
    runs, waiting = [], {}
    for turn in numbers:
        feed = spark.read.schema(RESPONSES_DDL).parquet(f"{folder}/landed/turn={turn}")
        at = turns.filter(F.col("turn") == turn).select("param", "at")
        run = LiveTurn(spark, feed, warehouse, "", S.SyncType.LIVE, skip_stale=True, at=at)
        for kind in STEPS_EVENTS:
            run.step(kind)
        runs.append(run)
        for table, accepted in run.waiting.items():
            waiting[table] = waiting[table].unionByName(accepted) if table in waiting else accepted
    parts = touched_parts(waiting, warehouse.buckets) if waiting else {}
    for table in (t for t in TABLES if t in waiting):
        warehouse.merge(table, latest_day_per_key(waiting[table], table), None, parts=parts[table])
    for made in (folder, *(run.folder for run in runs)):
        remove_own_folder(spark, made)
