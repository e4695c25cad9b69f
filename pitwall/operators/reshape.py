"""Nested-data reshaping: lifting struct fields, unpivoting sides, exploding lists.

All of these are generators or projections evaluated inside one task per input row; none
shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.columns import alliance_order, is_member, side_breakdown

SIDES = ("red", "blue")


def unpivot_sides(elements: DataFrame) -> DataFrame:
    """Turn each match element `e` into a red row and a blue row, even when a side is null.

    Adds `alliance_color` and `side` (the side struct, possibly null).
    """
    sides = F.array(
        *[
            F.struct(F.lit(c).alias("alliance_color"), F.col(f"e.alliances.{c}").alias("side"))
            for c in SIDES
        ]
    )
    return elements.withColumn("_sides", sides).select(
        *[c for c in elements.columns], F.inline("_sides")
    )


def explode_members(sides: DataFrame) -> DataFrame:
    """One row per entry of a side's `team_keys`, nulls and repeats kept.

    Adds `slot` (0-based index in the list) and `team_key`, and the flags `is_surrogate` and
    `is_dq` (listed in that side's own surrogate or dq list; never null).
    """
    out = sides.select("*", F.posexplode("side.team_keys").alias("slot", "team_key"))
    return out.withColumns(
        {
            "is_surrogate": is_member("team_key", "side.surrogate_team_keys"),
            "is_dq": is_member("team_key", "side.dq_team_keys"),
        }
    )


def with_side_breakdown(sides: DataFrame) -> DataFrame:
    """Add `score_breakdown`: this side's member of the element's breakdown, as JSON text."""
    return sides.withColumn(
        "score_breakdown", side_breakdown("e.score_breakdown", F.col("alliance_color"))
    )


def positional_default_name(elements: DataFrame) -> DataFrame:
    """Name an unnamed alliance `Alliance <pos + 1>`; an empty name stays empty.

    Adds `name` and `order` (parsed from the resulting name).
    """
    name = F.coalesce(F.col("e.name"), F.concat(F.lit("Alliance "), (F.col("pos") + 1)))
    return elements.withColumn("name", name).withColumn("order", alliance_order("name"))


def explode_with_position(elements: DataFrame, column: str = "e.picks") -> DataFrame:
    """One row per list entry with its 1-based position, numbered before any filtering."""
    return elements.select(
        "*", F.posexplode(column).alias("_p", "team_key")
    ).withColumn("pick_order", F.col("_p") + 1).drop("_p")


def union_all(*frames: DataFrame) -> DataFrame:
    """Stack frames with the same columns, by name, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
