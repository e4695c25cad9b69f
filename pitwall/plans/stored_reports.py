"""Reports over the stored tables: relationship views, scopes, counts and match statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.columns import alliance_order as _alliance_order
from pitwall.functions.columns import endpoint_pattern
from pitwall.operators import ratings as R
from pitwall.operators import schedule as C
from pitwall.operators import scope as S
from pitwall.operators import stats as A
from pitwall.operators import views as V
from pitwall.operators.breakdowns import breakdown_profile as _breakdown_profile
from pitwall.operators.positions import ordered_positions
from pitwall.operators.reshape import union_all as _union_all
from pitwall.operators.skills import season_skill_ratings as _season_skill_ratings
from pitwall.plans.checks import Keeper
from pitwall.plans.inputs import as_of_or_default, stored
from pitwall.session import new_work_dir


def alliance_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order parsed from each stored alliance name (`Alliance <n>`), else null."""
    a = stored(spark, data_dir, "alliances")
    return a.select("event_key", "name", _alliance_order("name").alias("parsed_order"))


def arrays_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking value lists encoded as JSON text for a relational export."""
    r = stored(spark, data_dir, "rankings")
    return r.select(
        "event_key", "team_key",
        F.to_json("sort_orders").alias("sort_orders_json"),
        F.to_json("extra_stats").alias("extra_stats_json"),
    )


def bootstrap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of five stored tables and whether a full sync is needed."""
    tables = {
        "teams": stored(spark, data_dir, "teams"),
        "events": stored(spark, data_dir, "events"),
        "matches": stored(spark, data_dir, "matches"),
        "rankings": stored(spark, data_dir, "rankings"),
        "alliances": stored(spark, data_dir, "alliances"),
    }
    return A.bootstrap_counts(tables)


def local_date(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Date of `as_of` in each stored event's time zone (null or empty zone: UTC)."""
    e = S.event_activity(stored(spark, data_dir, "events"), as_of_or_default(as_of))
    return e.select("key", "timezone", "local_date")


def event_is_active(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Whether each stored event is active at `as_of`."""
    e = S.event_activity(stored(spark, data_dir, "events"), as_of_or_default(as_of))
    return e.select("key", "local_date", "active")


def event_scope(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """FULL, LIVE and YEAR scope memberships of the stored events."""
    return S.event_scopes(stored(spark, data_dir, "events"), as_of_or_default(as_of))


def events_by_start_date(
    spark: SparkSession, data_dir: str, as_of: str | None = None
) -> DataFrame:
    """FULL-scope events ordered by start date, ties by key, with their position."""
    events = stored(spark, data_dir, "events")
    full = S.scoped_event_keys(events, as_of_or_default(as_of), S.SyncType.FULL)
    rows = events.join(full.withColumnRenamed("event_key", "key"), "key", "left_semi")
    return ordered_positions(rows.select("key", "start_date"), ["start_date", "key"])


def etags_for_endpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored tokens of the per-event matches endpoints."""
    e = stored(spark, data_dir, "etags")
    return e.filter(F.col("endpoint").like(endpoint_pattern("matches"))).select(
        "endpoint", "etag"
    )


def roster_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted set of roster teams per stored event."""
    return V.roster_sets(stored(spark, data_dir, "event_teams"))


def team_number_from_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct roster team key with its number."""
    return V.team_numbers(stored(spark, data_dir, "event_teams"))


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Red side rows stacked on blue side rows, each with its match's event."""
    sides = stored(spark, data_dir, "match_alliances")
    matches = stored(spark, data_dir, "matches").select(
        F.col("key").alias("match_key"), "event_key"
    )
    parts = [
        sides.filter(F.col("alliance_color") == c)
        .join(matches, "match_key")
        .select("match_key", "alliance_color", "event_key", "score")
        for c in ("red", "blue")
    ]
    return _union_all(*parts)


def team_season_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wins, losses and ties per team and season from stored played matches."""
    return A.team_season_records(
        stored(spark, data_dir, "match_alliances"),
        stored(spark, data_dir, "match_alliance_teams"),
    )


def event_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score statistics of played matches per stored event and competition level."""
    return A.event_score_summary(
        stored(spark, data_dir, "matches"), stored(spark, data_dir, "match_alliances")
    )


def join_event_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored event with its optional district's names."""
    return V.join_event_district(
        stored(spark, data_dir, "events"), stored(spark, data_dir, "event_districts")
    )


def join_event_divisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored parent event with each of its divisions."""
    return V.join_event_divisions(stored(spark, data_dir, "events"))


def join_event_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams of each stored event with team and event attributes."""
    return V.join_event_teams(
        stored(spark, data_dir, "events"),
        stored(spark, data_dir, "event_teams"),
        stored(spark, data_dir, "teams"),
    )


def join_match_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event, match, side and team slot in one row."""
    return V.join_match_detail(
        stored(spark, data_dir, "events"),
        stored(spark, data_dir, "matches"),
        stored(spark, data_dir, "match_alliances"),
        stored(spark, data_dir, "match_alliance_teams"),
    )


def join_team_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per roster entry: match slots, picks and rank, without multiplying rows."""
    return V.join_team_participation(
        stored(spark, data_dir, "event_teams"),
        stored(spark, data_dir, "match_alliance_teams"),
        stored(spark, data_dir, "alliance_teams"),
        stored(spark, data_dir, "rankings"),
    )


def join_alliance_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alliances with event name, captain, pick count and backup nicknames."""
    return V.join_alliance_members(
        stored(spark, data_dir, "alliances"),
        stored(spark, data_dir, "alliance_teams"),
        stored(spark, data_dir, "events"),
        stored(spark, data_dir, "teams"),
    )


def team_event_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The events each team attended, with its rank, record and alliance role."""
    return V.team_event_history(
        *(stored(spark, data_dir, t)
          for t in ("event_teams", "events", "rankings", "alliances", "alliance_teams"))
    )


def team_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points each team adds to its side's score at each event."""
    return R.team_contributions(
        *(stored(spark, data_dir, t) for t in ("matches", "match_alliances", "match_alliance_teams"))
    )


def season_skill_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skill rating of every team per season, from its match results."""
    return _season_skill_ratings(
        *(stored(spark, data_dir, t)
          for t in ("events", "matches", "match_alliances", "match_alliance_teams")),
        keep=Keeper(spark, new_work_dir(spark, "ratings")),
    )


def event_schedule_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches per team and hour of each event, and how close together they are."""
    return C.event_schedule_load(
        stored(spark, data_dir, "matches"), stored(spark, data_dir, "match_alliance_teams")
    )


def rank_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chances of each team to end among the first eight, from half of the event's matches."""
    return C.rank_forecast(
        *(stored(spark, data_dir, t)
          for t in ("matches", "match_alliances", "match_alliance_teams", "rankings"))
    )


def breakdown_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields of the score breakdowns per season, with their values and who won with them."""
    return _breakdown_profile(stored(spark, data_dir, "match_alliances"))
