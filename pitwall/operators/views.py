"""Relationship views over the stored tables, and the semi joins of the loaders.

All are equi-joins on declared keys.  Children are aggregated to their join key before they
are joined to a parent, so a roster entry with many match slots never multiplies rows, and
the shuffles carry one row per key rather than one per child.  Join strategies are left to
the optimizer and to adaptive execution, which broadcasts a side only once its measured size
is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.columns import team_number_from_key


def semi_known_teams(pairs: DataFrame, teams: DataFrame) -> DataFrame:
    """Roster pairs whose team exists among the stored teams."""
    return pairs.join(teams.select(F.col("key").alias("team_key")), "team_key", "left_semi")


def semi_event_roster(rows: DataFrame, event_teams: DataFrame) -> DataFrame:
    """Rows whose (event_key, team_key) is on the stored roster; no roster keeps nothing."""
    roster = event_teams.select("event_key", "team_key")
    return rows.join(roster, ["event_key", "team_key"], "left_semi")


def semi_scoped_events(rows: DataFrame, scoped_keys: DataFrame, column: str = "param") -> DataFrame:
    """Rows whose event key (`column`) is in the scoped key set (`event_key`)."""
    keys = scoped_keys.select(F.col("event_key").alias(column)).distinct()
    return rows.join(keys, column, "left_semi")


def join_event_district(events: DataFrame, districts: DataFrame) -> DataFrame:
    """Each event with its optional district's abbreviation and display name."""
    d = districts.select(
        F.col("key").alias("district_key"), "abbreviation", "display_name"
    ).dropDuplicates(["district_key"])
    return events.select("key", "district_key").join(d, "district_key", "left").select(
        "key", "district_key", "abbreviation", "display_name"
    )


def join_event_divisions(events: DataFrame) -> DataFrame:
    """Each parent event with each of its division events."""
    parents = events.select(F.col("key").alias("parent_key"), F.col("name").alias("parent_name"))
    divisions = events.filter(F.col("parent_event_key").isNotNull()).select(
        F.col("parent_event_key").alias("parent_key"),
        F.col("key").alias("division_key"),
        F.col("name").alias("division_name"),
    )
    return divisions.join(parents, "parent_key").select(
        "parent_key", "parent_name", "division_key", "division_name"
    )


def join_event_teams(events: DataFrame, event_teams: DataFrame, teams: DataFrame) -> DataFrame:
    """Teams of each event, with team and event attributes, through the roster table."""
    e = events.select(F.col("key").alias("event_key"), F.col("name").alias("event_name"), "year")
    t = teams.select(F.col("key").alias("team_key"), "team_number", "nickname")
    pairs = event_teams.select("event_key", "team_key").distinct()
    return pairs.join(e, "event_key").join(t, "team_key").select(
        "event_key", "event_name", "year", "team_key", "team_number", "nickname"
    )


def join_match_detail(
    events: DataFrame, matches: DataFrame, sides: DataFrame, slots: DataFrame
) -> DataFrame:
    """Event, match, side and team slot in one row; a side without slots gives one row."""
    e = events.select(F.col("key").alias("event_key"), "year")
    m = matches.select(F.col("key").alias("match_key"), "event_key", "comp_level")
    s = sides.select("match_key", "alliance_color", "score")
    t = slots.select("match_key", "alliance_color", "team_key", "is_surrogate", "is_dq")
    return (
        m.join(e, "event_key")
        .join(s, "match_key")
        .join(t, ["match_key", "alliance_color"], "left")
        .select(
            "event_key", "year", "match_key", "comp_level", "alliance_color", "score",
            "team_key", "is_surrogate", "is_dq",
        )
    )


def join_team_participation(
    event_teams: DataFrame, slots: DataFrame, picks: DataFrame, rankings: DataFrame
) -> DataFrame:
    """Per roster entry: number of match slots, number of picks and rank."""
    key = ["event_key", "team_key"]
    n_slots = slots.groupBy(*key).agg(F.count(F.lit(1)).alias("n_slots"))
    n_picks = picks.groupBy(*key).agg(F.count(F.lit(1)).alias("n_picks"))
    rank = rankings.groupBy(*key).agg(F.min("rank").alias("rank"))
    return (
        event_teams.select(*key)
        .distinct()
        .join(n_slots, key, "left")
        .join(n_picks, key, "left")
        .join(rank, key, "left")
        .select(
            *key,
            F.coalesce("n_slots", F.lit(0)).cast("long").alias("n_slots"),
            F.coalesce("n_picks", F.lit(0)).cast("long").alias("n_picks"),
            "rank",
        )
    )


def join_alliance_members(
    alliances: DataFrame, picks: DataFrame, events: DataFrame, teams: DataFrame
) -> DataFrame:
    """Alliances with event name, captain, pick count and backup team nicknames."""
    per_alliance = picks.groupBy("event_key", F.col("alliance_name").alias("name")).agg(
        F.max_by("team_key", F.when(F.col("pick_order") == 1, F.lit(1))).alias("captain"),
        F.count(F.lit(1)).alias("n_picks"),
    )
    e = events.select(F.col("key").alias("event_key"), F.col("name").alias("event_name"))
    nick_in = teams.select(F.col("key").alias("backup_in"), F.col("nickname").alias("backup_in_nickname"))
    nick_out = teams.select(F.col("key").alias("backup_out"), F.col("nickname").alias("backup_out_nickname"))
    return (
        alliances.select("event_key", "name", "backup_in", "backup_out")
        .join(per_alliance, ["event_key", "name"], "left")
        .join(e, "event_key", "left")
        .join(nick_in, "backup_in", "left")
        .join(nick_out, "backup_out", "left")
        .select(
            "event_key", "name", "event_name", "captain",
            F.coalesce("n_picks", F.lit(0)).cast("long").alias("n_picks"),
            "backup_in_nickname", "backup_out_nickname",
        )
    )


def join_ranking_labels(standings: DataFrame, infos: DataFrame) -> DataFrame:
    """Pair each standing's `sort_orders` values with the label at the same position.

    `standings` has event_key, team_key, sort_orders; `infos` has event_key,
    sort_order_info.  The label is null when the label list is shorter.
    """
    return _labelled(standings, infos, "sort_orders", "sort_order_info").drop("precision")


def join_extra_stats_labels(standings: DataFrame, infos: DataFrame) -> DataFrame:
    """The same for `extra_stats` and `extra_stats_info`, with each label's precision."""
    return _labelled(standings, infos, "extra_stats", "extra_stats_info")


def _labelled(standings: DataFrame, infos: DataFrame, values: str, labels: str) -> DataFrame:
    pairs = standings.join(infos.select("event_key", labels), "event_key", "left").select(
        "event_key", "team_key", labels, F.posexplode(values).alias("pos", "value")
    )
    label = F.get(labels, F.col("pos"))
    return pairs.select(
        "event_key", "team_key", F.col("pos").cast("int").alias("pos"), "value",
        label["name"].alias("label"), label["precision"].alias("precision"),
    )


def team_event_history(
    event_teams: DataFrame,
    events: DataFrame,
    rankings: DataFrame,
    alliances: DataFrame,
    picks: DataFrame,
) -> DataFrame:
    """Each roster entry with its event, rank, record and playoff alliance.

    A picked team is the captain or a pick of the alliance where it was picked first; a team
    that was only called in is a backup of the first such alliance by name.
    """
    pair = ["event_key", "team_key"]
    picked = picks.groupBy(*pair).agg(F.min(F.struct("pick_order", "alliance_name")).alias("pick"))
    called = (
        alliances.filter(F.col("backup_in").isNotNull())
        .groupBy("event_key", F.col("backup_in").alias("team_key"))
        .agg(F.min("name").alias("backup_of"))
    )
    record = rankings.select(*pair, "rank", "wins", "losses", "ties").dropDuplicates(pair)
    about = events.select(F.col("key").alias("event_key"), F.col("name").alias("event_name"), "start_date")
    role = (
        F.when(F.col("pick.pick_order") == 1, "captain")
        .when(F.col("pick").isNotNull(), "pick")
        .when(F.col("backup_of").isNotNull(), "backup")
    )
    return (
        event_teams.select(*pair)
        .join(about, "event_key", "left")
        .join(record, pair, "left")
        .join(picked, pair, "left")
        .join(called, pair, "left")
        .select(
            "team_key", "event_key", "event_name", "start_date", "rank", "wins", "losses", "ties",
            F.coalesce("pick.alliance_name", "backup_of").alias("alliance_name"),
            role.alias("alliance_role"),
            "pick.pick_order",
        )
    )


def roster_sets(event_teams: DataFrame) -> DataFrame:
    """Sorted set of roster teams per event; events without a roster are absent."""
    return event_teams.groupBy("event_key").agg(
        F.sort_array(F.collect_set("team_key")).alias("team_keys")
    )


def team_numbers(event_teams: DataFrame) -> DataFrame:
    """Each distinct roster team key with its number (null when not `frc<digits>`)."""
    return event_teams.select("team_key").distinct().select(
        "team_key", team_number_from_key("team_key").alias("team_number")
    )
