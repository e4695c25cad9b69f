"""Skill ratings per season: each match changes the ratings that its teams enter the next one with.

A match depends on nothing but earlier matches of its own teams.  So the weeks of a season follow
each other, and inside a week all events that share no team are rated side by side, as are all
seasons.  The largest task holds the events of one week that are linked by teams.
"""

from __future__ import annotations

from collections.abc import Callable
from math import exp, sqrt

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.ratings import played_sides

# A new team's mean and deviation, the spread of one performance, what a match adds to the
# deviation, and how far one match may narrow it.
START_MEAN, START_DEVIATION = 25.0, 25 / 3
PERFORMANCE, DRIFT, LEAST_SHRINK = 25 / 6, 25 / 300, 1e-4

RATING = "year int, team_key string, played long, mean double, variance double"
# Matches without a time come after all weeks.
UNTIMED = 2**31 - 1
_WEEK = ["year", "week"]


def rate(ratings: dict[str, list], red: list[str], blue: list[str], result: float) -> None:
    """Apply one match; `result` is 1, 0.5 or 0 for red.  A rating is [mean, variance, played]."""
    for team in (*red, *blue):
        own = ratings.setdefault(team, [START_MEAN, START_DEVIATION**2, 0])
        own[1] += DRIFT**2
        own[2] += 1
    mean, variance = (
        [sum(ratings[t][i] for t in side) for side in (red, blue)] for i in (0, 1)
    )
    spread = sqrt(sum(variance) + 2 * PERFORMANCE**2)
    expected = 1 / (1 + exp((mean[1] - mean[0]) / spread))
    for side, own, r, p in ((red, variance[0], result, expected), (blue, variance[1], 1 - result, 1 - expected)):
        shrink = sqrt(own) / spread * p * (1 - p) / spread**2
        for team in side:
            rating = ratings[team]
            rating[0] += rating[1] / spread * (r - p)
            rating[1] *= max(LEAST_SHRINK, 1 - rating[1] * shrink)


def rate_together(games: pd.DataFrame, entering: pd.DataFrame) -> pd.DataFrame:
    """Ratings after the week of all teams of one group of linked events."""
    known = entering[entering["played"].notna()]
    ratings = {
        team: [mean, variance, int(played)]
        for team, mean, variance, played in zip(
            known["team_key"], known["mean"], known["variance"], known["played"]
        )
    }
    games = games.sort_values(["at", "match_key"])
    for red, blue, result in zip(games["red"], games["blue"], games["result"]):
        rate(ratings, list(red), list(blue), result)
    year = games["year"].iloc[0]
    rows = [(year, team, played, mean, variance) for team, (mean, variance, played) in ratings.items()]
    return pd.DataFrame(rows, columns=["year", "team_key", "played", "mean", "variance"])


def season_games(
    events: DataFrame, matches: DataFrame, sides: DataFrame, slots: DataFrame
) -> DataFrame:
    """Matches that count, with their season, the week in it, both sides and red's result."""
    when = F.coalesce("actual_time", "time")
    monday = F.trunc(when.cast("date"), "week")
    first_monday = F.trunc(F.make_date("year", F.lit(1), F.lit(1)), "week")
    week = (F.datediff(monday, first_monday) / 7).cast("int")
    order = matches.join(events.select(F.col("key").alias("event_key"), "year"), "event_key").select(
        F.col("key").alias("match_key"), "event_key", "year",
        F.coalesce(week, F.lit(UNTIMED)).alias("week"),
        F.coalesce(F.unix_micros(when), F.lit(0)).alias("at"),
    )
    result = F.when(F.col("red.score") > F.col("blue.score"), 1.0).when(
        F.col("red.score") == F.col("blue.score"), 0.5
    ).otherwise(0.0)
    red, blue = F.col("red.teams"), F.col("blue.teams")
    counts = (F.size(red) > 0) & (F.size(blue) > 0) & ~F.arrays_overlap(red, blue)
    return played_sides(sides, slots).filter(counts).join(order, "match_key").select(
        *order.columns, red.alias("red"), blue.alias("blue"), result.alias("result")
    )


def linked_events(plays: DataFrame, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Add `group`: equal for events of a week that share a team, directly or through others.

    `plays` has one row per season, week, event and team.  Each turn hands the least group name
    on to the teams of an event and from them to their other events, until none changes.
    """
    groups = keep(plays.withColumn("group", F.col("event_key")), "groups")
    of_team = Window.partitionBy(*_WEEK, "team_key")
    of_event = Window.partitionBy(*_WEEK, "event_key")
    while True:
        least = groups.withColumn("least", F.min("group").over(of_team))
        least = keep(least.withColumn("least", F.min("least").over(of_event)), "groups")
        if least.filter(F.col("least") < F.col("group")).isEmpty():
            return groups
        groups = least.drop("group").withColumnRenamed("least", "group")


def season_skill_ratings(
    events: DataFrame,
    matches: DataFrame,
    sides: DataFrame,
    slots: DataFrame,
    keep: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    """Skill of every team after its last match of each season, and how sure it is.

    One step per week of the season, at most 54 and one for matches without a time; each handles
    that week of all seasons.  `keep(rows, name)` writes an intermediate result and reads it back.
    """
    games = keep(season_games(events, matches, sides, slots), "games")
    teams = F.explode(F.concat("red", "blue")).alias("team_key")
    groups = linked_events(games.select(*_WEEK, "event_key", teams).distinct(), keep)
    events_of_group = groups.select(*_WEEK, "event_key", "group").distinct()
    games = keep(games.join(events_of_group, [*_WEEK, "event_key"]), "grouped-games")
    ratings = games.sparkSession.createDataFrame([], RATING)
    for (week,) in sorted(games.select("week").distinct().collect()):
        playing = groups.filter(F.col("week") == week).select("year", "group", "team_key").distinct()
        entering = playing.join(ratings, ["year", "team_key"], "left")
        rated = (
            games.filter(F.col("week") == week).groupBy("year", "group")
            .cogroup(entering.groupBy("year", "group"))
            .applyInPandas(rate_together, RATING)
        )
        resting = ratings.join(playing, ["year", "team_key"], "left_anti")
        ratings = keep(resting.unionByName(rated), f"week-{week}")
    return ratings.select(
        "team_key", "year", "played", F.col("mean").alias("skill"),
        F.sqrt("variance").alias("uncertainty"),
    )
