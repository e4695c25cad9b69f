"""Table normalizers: parsed responses of one kind in, rows of one entity table out.

Each normalizer returns *tagged rows*: the table's columns plus the provenance of the row
(`endpoint`, `fetched_at`, `etag`, `param`, `pos` and `sub`, the position inside a nested
list).  Tags let the quality checks blame a response and let `newest_per_key` pick the row
of the newest response.  `table_rows` strips them.

All normalizers are narrow (scans, generators and projections), except the districts one,
which removes identical district rows within each response with a small aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.columns import epoch_to_timestamp, parse_date
from pitwall.operators.filters import (
    drop_null_keys,
    exclude_team_keys,
    exclude_team_numbers,
    keep_events,
)
from pitwall.operators.reshape import (
    explode_members,
    explode_with_position,
    positional_default_name,
    unpivot_sides,
    with_side_breakdown,
)
from pitwall.schemas import TABLES
from pitwall.sources.scan import (
    PROVENANCE,
    scan_envelope_details,
    scan_envelope_header,
    scan_keys,
    scan_records,
)

TAGS = [*PROVENANCE, "pos", "sub"]


def _tagged(df: DataFrame, table: str, sub: str | None = None) -> DataFrame:
    spec = TABLES[table]
    subcol = F.col(sub) if sub else F.lit(0)
    return df.select(
        *PROVENANCE, "pos", subcol.cast("int").alias("sub"),
        *[F.col(c).cast(spec.schema[c].dataType).alias(c) for c in spec.columns],
    )


def table_rows(tagged: DataFrame, table: str) -> DataFrame:
    """Drop the provenance tags, keeping the table's columns in order."""
    return tagged.select(*TABLES[table].columns)


# --- teams --------------------------------------------------------------------------------------

def team_elements(usable_teams: DataFrame) -> DataFrame:
    """Team page elements, flattened, before the band filter."""
    return scan_records(usable_teams).select(*PROVENANCE, "pos", "e.*")


def normalize_teams(usable_teams: DataFrame) -> DataFrame:
    """Team profiles, minus the reserved number band."""
    return _tagged(exclude_team_numbers(team_elements(usable_teams)), "teams")


# --- events and districts -----------------------------------------------------------------------

def event_elements(usable_events: DataFrame) -> DataFrame:
    """Event elements, flattened, before any filter (`district` kept as a struct)."""
    return scan_records(usable_events).select(*PROVENANCE, "pos", "e.*")


def surviving_events(usable_events: DataFrame) -> DataFrame:
    """Event elements that pass the type, key and cancellation filters."""
    return keep_events(event_elements(usable_events))


def normalize_events(usable_events: DataFrame) -> DataFrame:
    """Filtered events with `district_key` and parsed dates."""
    df = surviving_events(usable_events).withColumns(
        {
            "district_key": F.col("district.key"),
            "start_date": parse_date("start_date"),
            "end_date": parse_date("end_date"),
        }
    )
    return _tagged(df, "events")


def normalize_event_districts(usable_events: DataFrame) -> DataFrame:
    """Districts of the surviving events; events without a district give none.

    Identical district rows of one response count once (many events share a district), so
    only two different spellings of one key make a repeated key.
    """
    df = drop_null_keys(surviving_events(usable_events), "district")
    rows = df.select(*PROVENANCE, "pos", "district.*")
    rows = rows.groupBy(*PROVENANCE, "key", "year", "abbreviation", "display_name").agg(
        F.max("pos").alias("pos")
    )
    return _tagged(rows, "event_districts")


# --- rosters ------------------------------------------------------------------------------------

def normalize_event_teams(usable_rosters: DataFrame) -> DataFrame:
    """Roster pairs with valid, non-band team keys; the event key comes from the request."""
    df = exclude_team_keys(drop_null_keys(scan_keys(usable_rosters), "team_key"))
    return _tagged(df.withColumn("event_key", F.col("param")), "event_teams")


# --- matches ------------------------------------------------------------------------------------

def match_sides(usable_matches: DataFrame) -> DataFrame:
    """Two rows per match element (red, blue), each with its `side` struct."""
    return unpivot_sides(scan_records(usable_matches))


def normalize_matches(usable_matches: DataFrame) -> DataFrame:
    """Match headers with four UTC timestamps; nothing is filtered."""
    df = scan_records(usable_matches).select(
        *PROVENANCE, "pos",
        F.col("e.key").alias("key"),
        F.col("e.event_key").alias("event_key"),
        F.col("e.comp_level").alias("comp_level"),
        F.col("e.set_number").alias("set_number"),
        F.col("e.match_number").alias("match_number"),
        F.col("e.winning_alliance").alias("winning_alliance"),
        *[
            epoch_to_timestamp(f"e.{c}").alias(c)
            for c in ("time", "actual_time", "predicted_time", "post_result_time")
        ],
    )
    return _tagged(df, "matches")


def normalize_match_alliances(usable_matches: DataFrame) -> DataFrame:
    """Two side rows per match, with score (-1 kept) and that side's breakdown."""
    df = with_side_breakdown(match_sides(usable_matches)).select(
        *PROVENANCE, "pos",
        F.col("e.key").alias("match_key"),
        "alliance_color",
        F.col("side.score").alias("score"),
        "score_breakdown",
        F.when(F.col("alliance_color") == "red", 0).otherwise(1).alias("_side_no"),
    )
    return _tagged(df, "match_alliances", sub="_side_no")


def match_members(usable_matches: DataFrame) -> DataFrame:
    """Every listed team of every side, with slot and flags, before any key filter."""
    df = explode_members(match_sides(usable_matches))
    return df.select(
        *PROVENANCE, "pos",
        F.col("e.key").alias("match_key"),
        "alliance_color", "slot", "team_key", "is_surrogate", "is_dq",
        F.col("param").alias("event_key"),
        (F.when(F.col("alliance_color") == "red", 0).otherwise(1000) + F.col("slot"))
        .alias("_sub"),
    )


def normalize_match_alliance_teams(usable_matches: DataFrame) -> DataFrame:
    """One row per match, side and valid team key, with surrogate and dq flags.

    `event_key` is the request's event key, not the payload's.
    """
    df = exclude_team_keys(drop_null_keys(match_members(usable_matches), "team_key"))
    return _tagged(df, "match_alliance_teams", sub="_sub")


# --- rankings -----------------------------------------------------------------------------------

def normalize_rankings(usable_rankings: DataFrame) -> DataFrame:
    """Qualification standings with the record flattened; event key from the request."""
    df = scan_envelope_details(usable_rankings).select(
        *PROVENANCE, "pos",
        F.col("param").alias("event_key"),
        F.col("e.team_key").alias("team_key"),
        F.col("e.rank").alias("rank"),
        F.col("e.matches_played").alias("matches_played"),
        F.col("e.record.wins").alias("wins"),
        F.col("e.record.losses").alias("losses"),
        F.col("e.record.ties").alias("ties"),
        F.col("e.dq").alias("dq"),
        F.col("e.qual_average").alias("qual_average"),
        F.col("e.extra_stats").alias("extra_stats"),
        F.col("e.sort_orders").alias("sort_orders"),
    )
    return _tagged(exclude_team_keys(drop_null_keys(df, "team_key")), "rankings")


def normalize_ranking_event_infos(usable_rankings: DataFrame) -> DataFrame:
    """One label row per non-null rankings document, even with no standings."""
    df = scan_envelope_header(usable_rankings).withColumns(
        {"event_key": F.col("param"), "pos": F.lit(0)}
    )
    return _tagged(df, "ranking_event_infos")


# --- alliances ----------------------------------------------------------------------------------

def alliance_elements(usable_alliances: DataFrame) -> DataFrame:
    """Alliance elements with default names and parsed order."""
    return positional_default_name(scan_records(usable_alliances))


def normalize_alliances(usable_alliances: DataFrame) -> DataFrame:
    """Playoff alliances with default names, order, backups, status and flattened records."""
    s = "e.status"
    df = alliance_elements(usable_alliances).select(
        *PROVENANCE, "pos",
        F.col("param").alias("event_key"),
        "name", "order",
        F.col("e.backup.in").alias("backup_in"),
        F.col("e.backup.out").alias("backup_out"),
        F.col(f"{s}.status").alias("status"),
        F.col(f"{s}.level").alias("level"),
        F.col(f"{s}.record.wins").alias("wins"),
        F.col(f"{s}.record.losses").alias("losses"),
        F.col(f"{s}.record.ties").alias("ties"),
        F.col(f"{s}.current_level_record.wins").alias("current_level_wins"),
        F.col(f"{s}.current_level_record.losses").alias("current_level_losses"),
        F.col(f"{s}.current_level_record.ties").alias("current_level_ties"),
        F.col(f"{s}.playoff_type").alias("playoff_type"),
        F.col(f"{s}.playoff_average").alias("playoff_average"),
        F.col(f"{s}.double_elim_round").alias("double_elim_round"),
        F.col(f"{s}.round_robin_rank").alias("round_robin_rank"),
        F.col(f"{s}.advanced_to_round_robin_finals").alias("advanced_to_round_robin_finals"),
    )
    return _tagged(df, "alliances")


def alliance_picks(usable_alliances: DataFrame) -> DataFrame:
    """Every pick of every alliance with its 1-based position, before any key filter."""
    df = explode_with_position(alliance_elements(usable_alliances))
    return df.select(
        *PROVENANCE, "pos",
        F.col("param").alias("event_key"),
        F.col("name").alias("alliance_name"),
        "team_key", "pick_order",
    )


def normalize_alliance_teams(usable_alliances: DataFrame) -> DataFrame:
    """Picks in order, with gaps left by dropped keys; pick 1 is the captain."""
    df = exclude_team_keys(drop_null_keys(alliance_picks(usable_alliances), "team_key"))
    return _tagged(df, "alliance_teams", sub="pick_order")


# Normalizer of each table, by the kind of response it reads.
NORMALIZERS = {
    "teams": normalize_teams,
    "event_districts": normalize_event_districts,
    "events": normalize_events,
    "event_teams": normalize_event_teams,
    "matches": normalize_matches,
    "match_alliances": normalize_match_alliances,
    "match_alliance_teams": normalize_match_alliance_teams,
    "ranking_event_infos": normalize_ranking_event_infos,
    "rankings": normalize_rankings,
    "alliances": normalize_alliances,
    "alliance_teams": normalize_alliance_teams,
}
