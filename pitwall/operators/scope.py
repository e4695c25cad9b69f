"""Sync scopes: which events and seasons a refresh touches, decided at one instant `as_of`.

* FULL: events not active at `as_of`, any year (future events count as inactive);
* LIVE: events active at `as_of` whose year is the year of `as_of`;
* YEAR: events not active at `as_of` whose year is the year of `as_of`.

An event is active when the date of `as_of` in its own time zone lies between its start date
minus one day and its end date plus one day, both inclusive.
"""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.columns import event_is_active, local_date, utc_date

# First season with recorded events; 2021 had no in-person season and is skipped.
FIRST_SEASON = 1992
SKIPPED_SEASONS = (2021,)


class SyncType(str, Enum):
    FULL = "FULL"
    LIVE = "LIVE"
    YEAR = "YEAR"


def as_of_column(as_of: str) -> Column:
    """The instant `as_of` (text; UTC unless it carries an offset) as a timestamp literal.

    The text is read as UTC whatever the session time zone is.
    """
    text = as_of.strip()
    if not (text.endswith("Z") or "+" in text[10:] or text[10:].count("-") > 0):
        text += "Z"
    return F.lit(text).cast("timestamp")


def event_activity(events: DataFrame, as_of: Column) -> DataFrame:
    """Events with `local_date` (of `as_of`, in the event's zone) and `active`."""
    return events.withColumns(
        {
            "local_date": local_date(as_of, "timezone"),
            "active": event_is_active(as_of, "start_date", "end_date", "timezone"),
        }
    )


def is_live(as_of: Column) -> Column:
    """Whether an event is in LIVE scope: active, and of the `as_of` year."""
    active = event_is_active(as_of, "start_date", "end_date", "timezone")
    return active & (F.col("year") == F.year(utc_date(as_of)))


def event_scopes(events: DataFrame, as_of: Column) -> DataFrame:
    """One row per (key, scope) membership of stored events."""
    act = event_activity(events, as_of)
    this_year = F.col("year") == F.year(utc_date(as_of))
    scopes = F.array_compact(
        F.array(
            F.when(~F.col("active"), F.lit(SyncType.FULL.value)),
            F.when(F.col("active") & this_year, F.lit(SyncType.LIVE.value)),
            F.when(~F.col("active") & this_year, F.lit(SyncType.YEAR.value)),
        )
    )
    return act.select("key", F.explode(scopes).alias("scope"))


def scoped_event_keys(events: DataFrame, as_of: Column, sync_type: SyncType) -> DataFrame:
    """Keys (`event_key`) of the stored events in one scope."""
    return (
        event_scopes(events, as_of)
        .filter(F.col("scope") == sync_type.value)
        .select(F.col("key").alias("event_key"))
    )


def in_season_scope(year: Column, as_of: Column, sync_type: SyncType) -> Column:
    """Season filter: FULL covers 1992 to the `as_of` year, others that year; never 2021."""
    last = F.year(utc_date(as_of))
    first = F.lit(FIRST_SEASON) if sync_type == SyncType.FULL else last
    return year.between(first, last) & ~year.isin(*SKIPPED_SEASONS)
