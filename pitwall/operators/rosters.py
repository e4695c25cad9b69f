"""Rows that loads dropped because a team was not yet on its event's roster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Loads take the feed in batches of the live refresh interval, by landing time.
BATCH_MICROS = 420 * 1_000_000
_PAIR = ["event_key", "team_key"]


def _batch(landed_at: str) -> Column:
    return F.floor(F.unix_micros(landed_at) / BATCH_MICROS)


def late_roster_rows(
    read: DataFrame, listed: DataFrame, roster: DataFrame, stored: DataFrame
) -> DataFrame:
    """Rows that were dropped each time they were read and that the roster of today admits.

    `read` has table_name, event_key, team_key, item and landed_at of every row that loads read;
    `listed` has the roster pairs of the feed with landed_at; `roster` are the pairs known from
    the start; `stored` has the keys (table_name, event_key, team_key, item) that exist.

    A batch adds its roster pairs before it reads other rows.  So a row was always dropped if the
    last batch that read it came before the first one that listed its pair.
    """
    known_since = listed.groupBy(*_PAIR).agg(F.min("landed_at").alias("rostered_at"))
    times = read.groupBy("table_name", *_PAIR, "item").agg(
        F.min("landed_at").alias("dropped_at"), F.max("landed_at").alias("last_read")
    )
    return (
        times.join(known_since, _PAIR)
        .filter(_batch("last_read") < _batch("rostered_at"))
        .join(roster.select(*_PAIR), _PAIR, "left_anti")
        .join(stored, ["table_name", *_PAIR, "item"], "left_anti")
        .select("table_name", *_PAIR, "item", "dropped_at", "rostered_at")
    )
