"""Skill ratings against the same matches applied one by one.  All matches are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from feed_builder import CREATED
from pitwall.operators.skills import rate
from pitwall.plans import stored_reports


def made_up_season(seed: int) -> list[dict]:
    """Matches of one season: teams that change events inside a week, some without a time."""
    rng = random.Random(seed)
    teams = [f"frc{n}" for n in range(24)]
    games = []
    for n in range(90):
        week, event = rng.randrange(4), rng.randrange(5)
        # Each event draws on its own teams and a few of the next event.
        own = rng.sample(teams[event * 4 : event * 4 + 6], 4)
        start = dt.datetime(2026, 3, 2) + dt.timedelta(weeks=week, hours=rng.randrange(160))
        games.append(
            {"key": f"2026e{week}{event}_qm{n}", "event_key": f"2026e{week}{event}",
             "at": None if n % 15 == 0 else start, "red": own[:2], "blue": own[2:],
             "score": (rng.randrange(3), rng.randrange(3))}
        )
    return games


def test_weeks_side_by_side_equal_one_match_after_another(spark, folder):
    games = made_up_season(3)
    ratings: dict[str, list] = {}
    for g in sorted(games, key=lambda g: (g["at"] is None, g["at"] or CREATED, g["key"])):
        red, blue = g["score"]
        rate(ratings, sorted(g["red"]), sorted(g["blue"]), (1 + (red > blue) - (red < blue)) / 2)
    both = [(g, c, i) for g in games for i, c in enumerate(("red", "blue"))]
    path = folder(
        [],
        events=[{"key": k, "year": 2026} for k in sorted({g["event_key"] for g in games})],
        matches=[{"key": g["key"], "event_key": g["event_key"], "actual_time": g["at"]} for g in games],
        match_alliances=[
            {"match_key": g["key"], "alliance_color": c, "score": g["score"][i]} for g, c, i in both],
        match_alliance_teams=[
            {"match_key": g["key"], "alliance_color": c, "team_key": t} for g, c, _ in both for t in g[c]],
    )
    found = {r.team_key: r for r in stored_reports.season_skill_ratings(spark, path).collect()}
    assert set(found) == set(ratings)
    for team, (mean, variance, played) in ratings.items():
        assert found[team].played == played
        assert found[team].skill == pytest.approx(mean, rel=1e-12)
        assert found[team].uncertainty == pytest.approx(variance**0.5, rel=1e-12)


def test_no_matches_give_no_ratings(spark, folder):
    path = folder([], events=[{"key": "2026abc", "year": 2026}])
    assert stored_reports.season_skill_ratings(spark, path).collect() == []
