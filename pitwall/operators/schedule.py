"""Match schedules: how densely teams play, and who may end an event among the first eight."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_MICROS = 3600 * 1_000_000
# Trials per event: a chance is off by less than 0.02 with near certainty (over five deviations).
TRIALS = 20_000
LEADERS = 8


def event_schedule_load(matches: DataFrame, slots: DataFrame) -> DataFrame:
    """Matches per event, team and UTC hour, and how close together they are.

    Matches without a time form a row without an hour and count nowhere else.
    """
    at = F.unix_micros("time")
    # the place of a match's time among the event's different times
    times = Window.partitionBy("event_key").orderBy("time")
    timed = matches.select("event_key", F.col("key").alias("match_key"), "time", at.alias("at")).withColumn(
        "place", F.when(F.col("time").isNotNull(), F.dense_rank().over(times))
    )
    played = slots.select("match_key", "team_key").distinct().join(timed, "match_key")
    team = Window.partitionBy("event_key", "team_key", F.isnull("at")).orderBy("at")
    in_order = Window.partitionBy("event_key", "team_key", F.isnull("at")).orderBy("at", "match_key")
    next_hour = team.rangeBetween(0, HOUR_MICROS - 1)
    rows = played.select(
        "event_key",
        "team_key",
        F.timestamp_micros(F.floor(F.col("at") / HOUR_MICROS) * HOUR_MICROS).alias("hour"),
        F.when(F.col("at").isNotNull(), F.count("*").over(next_hour)).alias("within_hour"),
        ((F.col("at") - F.lag("at").over(in_order)) / 60_000_000).alias("gap"),
        (F.col("place") - F.lag("place").over(in_order) <= 1).alias("follows"),
    )
    return rows.groupBy("event_key", "team_key", "hour").agg(
        F.count("*").alias("n_matches"),
        F.max("within_hour").alias("busiest_60_minutes"),
        F.min("gap").alias("shortest_gap_minutes"),
        F.when(F.col("hour").isNotNull(), F.count_if("follows")).alias("back_to_back"),
    )


def top_eight(event: pd.DataFrame) -> pd.DataFrame:
    """Chance of each team of one event to end among the first eight, by repeated trials.

    `event` has one row per match and team slot: `match` (0, 1, ... in order), `red`, `team_key`,
    `surrogate` and the two scores, null for a match still to come.
    """
    team, names = pd.factorize(event["team_key"], sort=True)
    match = event["match"].to_numpy()
    red, counts = event["red"].to_numpy(bool), ~event["surrogate"].to_numpy(bool)
    own = event["red_score"].where(red, event["blue_score"]).to_numpy(float)
    other = event["blue_score"].where(red, event["red_score"]).to_numpy(float)
    known = ~np.isnan(own)
    n = len(names)
    scored = known & counts
    points = np.bincount(team[scored], 2.0 * (own > other)[scored] + (own == other)[scored], n)
    played = np.bincount(team[scored], minlength=n)
    shown = np.bincount(team[known], minlength=n)
    sides = event[known].drop_duplicates(["match", "red"]).index
    everyone = own[event.index.get_indexer(sides)].mean() if len(sides) else np.nan
    strength = np.where(shown > 0, np.bincount(team[known], own[known], n) / np.maximum(shown, 1), everyone)

    coming, place = np.unique(match[~known], return_inverse=True)
    member, is_red, counted = team[~known], red[~known], counts[~known]
    means = []
    for side in (is_red, ~is_red):
        size = np.bincount(place[side], minlength=len(coming))
        means.append(np.bincount(place[side], strength[member[side]], len(coming)) / np.maximum(size, 1))
    squares = np.square(means)
    total = squares.sum(axis=0)
    chance = np.where(total > 0, squares[0] / np.where(total > 0, total, 1), 0.5)
    slots = np.zeros((2, len(coming), n))
    np.add.at(slots, ((~is_red[counted]).astype(int), place[counted], member[counted]), 1)

    rng = np.random.default_rng(zlib.crc32(str(event["event_key"].iloc[0]).encode()))
    red_wins = (rng.random((TRIALS, len(coming))) < chance).astype(float)
    final = points + 2 * (red_wins @ slots[0] + (1 - red_wins) @ slots[1])
    in_all = played + slots.sum(axis=(0, 1))
    # Equal teams are put in order at random: different averages are further apart than this.
    order = final / np.maximum(in_all, 1) + rng.random(final.shape) * 1e-7
    first = np.argsort(-order, axis=1)[:, :LEADERS]
    return pd.DataFrame(
        {
            "event_key": event["event_key"].iloc[0],
            "team_key": names,
            "played": played,
            "points": points.astype(int),
            "top8_chance": np.bincount(first.ravel(), minlength=n) / TRIALS,
        }
    )


def rank_forecast(
    matches: DataFrame, sides: DataFrame, slots: DataFrame, rankings: DataFrame
) -> DataFrame:
    """Forecast from the first half of each event's qualification matches.

    A win gives two points, a tie one.  A team is as strong as its sides' mean score; a side wins
    with the square of its mean strength against the other's.  An event is one group: its size is
    that of a tournament.
    """
    teams = slots.groupBy("match_key", "team_key", (F.col("alliance_color") == "red").alias("red")).agg(
        F.max(F.coalesce("is_surrogate", F.lit(False))).alias("surrogate")
    )
    usable = (
        teams.groupBy("match_key", "team_key").agg(F.count("*").alias("n"), F.max("red").alias("red"), F.min("red").alias("all_red"))
        .groupBy("match_key")
        .agg(F.max("n").alias("n"), F.max("red").alias("any_red"), F.min("all_red").alias("all_red"))
        .filter((F.col("n") == 1) & F.col("any_red") & ~F.col("all_red"))
    )

    def score(color: str):
        found = F.max(F.when(F.col("alliance_color") == color, F.col("score")))
        return F.nullif(found, F.lit(-1)).alias(f"{color}_score")

    scores = sides.groupBy("match_key").agg(score("red"), score("blue"))
    event = Window.partitionBy("event_key")
    ordered = (
        matches.filter(F.col("comp_level") == "qm")
        .select("event_key", F.col("key").alias("match_key"), "match_number")
        .join(usable.select("match_key"), "match_key")
        .join(scores, "match_key", "left")
        .withColumns(
            {
                "match": F.row_number().over(event.orderBy("match_number", "match_key")) - 1,
                "n": F.count("*").over(event),
            }
        )
    )
    known = (F.col("match") < F.floor(F.col("n") / 2)) & F.col("red_score").isNotNull() & F.col("blue_score").isNotNull()
    rows = ordered.select(
        "event_key", "match_key", "match",
        *[F.when(known, F.col(c)).cast("double").alias(c) for c in ("red_score", "blue_score")],
    ).join(teams, "match_key")
    forecast = rows.groupBy("event_key").applyInPandas(
        top_eight, "event_key string, team_key string, played long, points long, top8_chance double"
    )
    ranks = rankings.select("event_key", "team_key", F.col("rank").alias("actual_rank"))
    return forecast.join(ranks, ["event_key", "team_key"], "left")
