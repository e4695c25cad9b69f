"""Statistics that need more than sums: team contributions and standings over time."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.filters import exclude_team_keys
from pitwall.sources.scan import scan_envelope_details

STANDING = ["rank", "matches_played", "wins", "losses", "ties", "dq"]


def played_sides(sides: DataFrame, slots: DataFrame) -> DataFrame:
    """Per match with two scores: `red`, `blue` (score and teams), teams in ascending order."""
    teams = slots.groupBy("match_key", "alliance_color").agg(
        F.sort_array(F.collect_set("team_key")).alias("teams")
    )
    scored = sides.filter(F.col("score").isNotNull() & (F.col("score") != -1))
    one = F.struct("score", F.coalesce("teams", F.array().cast("array<string>")).alias("teams"))

    def side(color: str):
        return F.any_value(F.when(F.col("alliance_color") == color, one), True).alias(color)

    return (
        scored.join(teams, ["match_key", "alliance_color"], "left")
        .groupBy("match_key")
        .agg(side("red"), side("blue"))
        .filter(F.col("red").isNotNull() & F.col("blue").isNotNull())
    )


def team_contributions(matches: DataFrame, sides: DataFrame, slots: DataFrame) -> DataFrame:
    """Points each team adds to its side at each event, by least squares over all its sides.

    Qualification matches only.  Of several solutions the one with the smallest sum of squares
    is taken.  An event is one group: its size is that of a tournament.
    """
    quals = matches.filter(F.col("comp_level") == "qm").select(
        F.col("key").alias("match_key"), "event_key"
    )
    games = played_sides(sides, slots).join(quals, "match_key")
    rows = games.select("event_key", "match_key", F.explode(F.array("red", "blue")).alias("s"))

    def solve(event: pd.DataFrame) -> pd.DataFrame:
        event = event[event["teams"].map(len) > 0]
        side = np.repeat(np.arange(len(event)), event["teams"].map(len))
        member, teams = pd.factorize(np.concatenate([[], *event["teams"]]), sort=True)
        listed = np.zeros((len(event), len(teams)))
        listed[side, member] = 1
        points = np.linalg.lstsq(listed, event["score"].to_numpy(float), rcond=None)[0]
        seen = pd.DataFrame({"team": member, "match": event["match_key"].to_numpy()[side]})
        return pd.DataFrame(
            {
                "event_key": [event["event_key"].iloc[0]] * len(teams) if len(event) else [],
                "team_key": teams,
                "n_matches": seen.groupby("team")["match"].nunique().to_numpy(),
                "contribution": points,
            }
        )

    return rows.select("event_key", "match_key", "s.*").groupBy("event_key").applyInPandas(
        solve, "event_key string, team_key string, n_matches long, contribution double"
    )


def standings_history(usable_rankings: DataFrame) -> DataFrame:
    """Each unbroken stretch of an equal standing of a team at an event, in order of fetching.

    Of several responses fetched at one time, the one landed last counts.
    """
    fetch = ["param", "fetched_at"]
    last = usable_rankings.groupBy(*fetch).agg(F.max("landed_at").alias("landed_at"))
    shown = scan_envelope_details(usable_rankings.join(last, [*fetch, "landed_at"], "left_semi"))
    rows = exclude_team_keys(shown.withColumn("team_key", F.col("e.team_key")))
    now = F.struct(
        "e.rank", "e.matches_played", "e.record.wins", "e.record.losses", "e.record.ties", "e.dq"
    )
    rows = rows.groupBy(F.col("param").alias("event_key"), "team_key", "fetched_at").agg(
        F.max_by(now, "pos").alias("now")
    )
    team = Window.partitionBy("event_key", "team_key").orderBy("fetched_at")
    return (
        rows.withColumn("before", F.lag("now").over(team))
        .filter(F.col("before").isNull() | ~F.col("now").eqNullSafe(F.col("before")))
        .select(
            "event_key",
            "team_key",
            F.col("fetched_at").alias("valid_from"),
            F.lead("fetched_at").over(team).alias("valid_to"),
            "now.*",
        )
    )
