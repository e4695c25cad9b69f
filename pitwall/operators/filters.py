"""Row filters of the normalizers.

Each is a narrow `filter` with a built-in predicate, so Catalyst can push it towards the scan
and fuse it into the surrounding code-generated stage.  Negated tests drop nulls on purpose:
an event with a null type, key or name is not loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.columns import (
    keep_event_key,
    keep_event_type,
    keep_not_cancelled,
    keep_team_key,
    keep_team_number,
)


def exclude_team_numbers(df: DataFrame, column: str = "team_number") -> DataFrame:
    """Drop rows whose team number is null or in the reserved band 9970-9999."""
    return df.filter(keep_team_number(column))


def exclude_team_keys(df: DataFrame, column: str = "team_key") -> DataFrame:
    """Drop rows whose team key is null, not `frc<digits>`, too large, or in the band."""
    return df.filter(keep_team_key(column))


def drop_null_keys(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose `column` is null."""
    return df.filter(F.col(column).isNotNull())


def exclude_event_types(df: DataFrame, column: str = "event_type") -> DataFrame:
    """Drop events of a null or non-competition type (-1, 7, 99, 100)."""
    return df.filter(keep_event_type(column))


def exclude_event_keys(df: DataFrame, column: str = "key") -> DataFrame:
    """Drop events with a null key or one of the fixed excluded keys."""
    return df.filter(keep_event_key(column))


def exclude_cancelled(df: DataFrame, column: str = "name") -> DataFrame:
    """Drop events whose name is null or contains `Cancelled` (case-sensitive)."""
    return df.filter(keep_not_cancelled(column))


def keep_events(df: DataFrame) -> DataFrame:
    """All three event filters, as the events normalizer applies them."""
    return exclude_cancelled(exclude_event_keys(exclude_event_types(df)))
