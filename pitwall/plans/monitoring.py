"""Reports on how well the feed follows live events."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators import changes as C
from pitwall.operators import monitoring as M
from pitwall.operators import normalize as N
from pitwall.operators.rosters import late_roster_rows as _late_roster_rows
from pitwall.operators.views import semi_known_teams
from pitwall.plans.inputs import responses, stored
from pitwall.schemas import EVENT_KINDS
from pitwall.sources.feed import parse_bodies, responses_of_kind, usable_responses

# Tables whose rows need a roster entry: the endpoint kind they come from, and the columns that
# name a row beside event and team.
ITEMS = {
    "match_alliance_teams": ("matches", ["match_key", "alliance_color"]),
    "rankings": ("rankings", []),
    "alliance_teams": ("alliances", ["alliance_name"]),
}


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans without a usable response while an event was live, per endpoint."""
    feed = responses(spark, data_dir)
    span = feed.agg(*[F.unix_micros(f("fetched_at")) for f in (F.min, F.max)]).first()
    ok = F.col("status") == 200
    fetches = reduce(
        DataFrame.unionByName,
        [
            parse_bodies(responses_of_kind(feed, kind), kind).select(
                *feed.columns[:3], "fetched_at", "landed_at", F.xxhash64("body").alias("body"),
                F.coalesce(ok & F.col("is_valid"), F.lit(False)).alias("usable"),
            )
            for kind in EVENT_KINDS
        ],
    ).distinct()
    fetches = fetches.select(
        "endpoint", F.unix_micros("fetched_at").alias("at"), "usable",
        (F.col("status") == 304).alias("unchanged"),
    )
    return M.feed_gaps(fetches, M.live_time(stored(spark, data_dir, "events"), span[0] or 0, span[1] or 0))


def result_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event, the time from a result's posting to its landing."""
    return M.result_latency(usable_responses(responses(spark, data_dir), "matches"))


def late_roster_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slots, standings and picks lost to a late roster that today's roster would admit."""
    feed = responses(spark, data_dir)
    ok = feed.filter(F.col("status") == 200)
    changed = C.changed_ids(C.response_ids(ok), stored(spark, data_dir, "etags"))
    request = ["endpoint", "fetched_at"]
    landings = ok.select(*request, "landed_at").distinct()

    def keyed(table: str, rows: DataFrame, *more: str) -> DataFrame:
        name, item = F.lit(table).alias("table_name"), F.concat_ws("|", *ITEMS[table][1]).alias("item")
        return rows.select(name, "event_key", "team_key", item, *more)

    read, present = [], []
    for table, (kind, _) in ITEMS.items():
        usable = C.keep_responses(usable_responses(feed, kind), changed)
        rows = N.NORMALIZERS[table](usable)
        read.append(keyed(table, rows, *request))
        present.append(keyed(table, stored(spark, data_dir, table)))
    listed = semi_known_teams(
        N.normalize_event_teams(usable_responses(feed, "event_teams")), stored(spark, data_dir, "teams")
    )
    return _late_roster_rows(
        reduce(DataFrame.unionByName, read).join(landings, request),
        listed.join(landings, request),
        stored(spark, data_dir, "event_teams"),
        reduce(DataFrame.unionByName, present),
    )
