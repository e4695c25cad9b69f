"""Reports on schedules, forecasts, breakdowns and the feed, against rows worked out by hand.

All events, matches and scores are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from feed_builder import at, match, response, side
from pitwall.plans import monitoring, stored_reports

KEY = "2026abc"


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns or df.columns).collect()), key=repr)


def test_schedule_load(spark, folder):
    minutes = {1: 0, 2: 20, 3: 40, 4: 70, 5: 70, 6: None, 7: 125}
    teams = {1: "ab", 2: "b", 3: "ab", 4: "ac", 5: "a", 6: "ab", 7: "c"}
    path = folder(
        [],
        matches=[{"key": f"{KEY}_qm{n}", "event_key": KEY, "time": m if m is None else at(m)} for n, m in minutes.items()],
        match_alliance_teams=[
            {"match_key": f"{KEY}_qm{n}", "alliance_color": color, "team_key": t}
            for n, keys in teams.items() for t in keys for color in ("red", "blue")[: 2 if n == 1 else 1]
        ] + [{"match_key": "gone", "alliance_color": "red", "team_key": "a"}],
    )
    noon, one, two = at(0), at(60), at(120)
    assert rows(stored_reports.event_schedule_load(spark, path)) == sorted([
        (KEY, "a", noon, 2, 3, 40.0, 0), (KEY, "a", one, 2, 2, 0.0, 2), (KEY, "a", None, 1, None, None, None),
        (KEY, "b", noon, 3, 3, 20.0, 2), (KEY, "b", None, 1, None, None, None),
        (KEY, "c", one, 1, 2, None, 0), (KEY, "c", two, 1, 1, 55.0, 1),
    ], key=repr)


def test_rank_forecast(spark, folder):
    """Ten teams, one a side.  Known: a beats b, c ties d.  To come: a against b, e against f, ..."""
    games = [("a", 30, "b", 10), ("c", 20, "d", 20), ("g", 5, "h", -1), ("a", 9, "b", 9), ("e", 1, "f", 2), ("i", 3, "j", 4)]
    path = folder(
        [],
        matches=[{"key": f"{KEY}_qm{n}", "event_key": KEY, "comp_level": "qm", "match_number": n} for n in range(6)],
        match_alliances=[
            {"match_key": f"{KEY}_qm{n}", "alliance_color": c, "score": s}
            for n, (_, r, _, b) in enumerate(games) for c, s in (("red", r), ("blue", b))
        ],
        match_alliance_teams=[
            {"match_key": f"{KEY}_qm{n}", "alliance_color": c, "team_key": t, "is_surrogate": t == "j"}
            for n, (r, _, b, _) in enumerate(games) for c, t in (("red", r), ("blue", b))
        ],
        rankings=[{"event_key": KEY, "team_key": "a", "rank": 1}],
    )
    found = {r.team_key: r for r in stored_reports.rank_forecast(spark, path).collect()}
    assert [(found[t].played, found[t].points, found[t].actual_rank) for t in "abcg"] == [
        (1, 2, 1), (1, 0, None), (1, 1, None), (0, 0, None)]
    assert sum(r.top8_chance for r in found.values()) == pytest.approx(8)
    # a, c and d always have points; b wins its second match with chance 100 / (900 + 100).
    assert [found[t].top8_chance for t in "acd"] == [1, 1, 1]
    # Without points are j, one of g/h and of e/f, and b and i unless they win: the last places
    # up to the eighth are dealt among them at random.
    chance = 0
    for b_wins, i_wins, p in ((1, 1, 0.05), (1, 0, 0.05), (0, 1, 0.45), (0, 0, 0.45)):
        with_points = 5 + b_wins + i_wins
        chance += p * (8 - with_points) / (10 - with_points)
    assert found["j"].top8_chance == pytest.approx(chance, abs=0.02)


def test_breakdown_profile(spark, folder):
    def sides(n, red, blue, *texts):
        return [{"match_key": f"{KEY}_qm{n}", "alliance_color": c, "score": s, "score_breakdown": t}
                for c, s, t in zip(("red", "blue"), (red, blue), texts)]

    path = folder([], match_alliances=[
        *sides(1, 9, 5, json.dumps({"p": 1.5, "a": {"b": True, "c.d": "7"}, "e": {}}), '{"p": 2, "a": {"b": false}}'),
        *sides(2, 4, 4, '{"p": 10, "list": [1], "none": null}', "{broken"),
        *sides(3, -1, 4, '{"p": 20}', "[1]"), *sides(4, 1, 0, '{"p": 4}', None),
    ])
    assert rows(stored_reports.breakdown_profile(spark, path)) == sorted([
        (2026, "p", 5, 5, 1.5, 20.0, 7.5, 2.75, 2.0), (2026, "a.b", 2, 2, 0.0, 1.0, 0.5, 1.0, 0.0),
        *[(2026, f, 1, 0, None, None, None, None, None) for f in ("a.c.d", "list", "none")],
    ], key=repr)


def test_feed_gaps(spark, folder):
    """The event is live for three days in New York; the feed covers the end of them."""
    url = f"/event/{KEY}/matches"
    end = dt.datetime(2026, 3, 2, 5)  # midnight in New York after the last live day
    minute = lambda n: int((end - at(0)).total_seconds() // 60) - n
    path = folder(
        [response("/teams/0", [], minute(300)), response(url, [], minute(200), "A"), response(url, [], minute(195), "B"),
         response(url, None, minute(150), status=304), response(url, None, minute(150), status=304),
         response(url, "[{", minute(140), raw=True), response(url, None, minute(130), status=500),
         response(url, [], minute(60), "C"), response(url, [], minute(-60), "D")],
        events=[{"key": KEY, "year": 2026, "start_date": dt.date(2026, 2, 28), "end_date": dt.date(2026, 2, 28),
                 "timezone": "America/New_York"}],
    )
    found = monitoring.feed_gaps(spark, path)
    assert found.count() == 6
    assert rows(found.filter(f"endpoint = '{url}'").drop("endpoint")) == [
        (1, at(minute(195)), at(minute(60)), 135 * 60.0, 1, 2),
        (2, at(minute(300)), at(minute(200)), 6000.0, 0, 0),
        (3, at(minute(60)), end, 3600.0, 0, 0),
    ]


def test_result_latency(spark, folder):
    posted = lambda n: int(at(n).replace(tzinfo=dt.timezone.utc).timestamp())

    def game(n, score, post):
        return match(KEY, n, side(score, []), side(3, []), post_result_time=post)

    url = f"/event/{KEY}/matches"
    path = folder([
        response(url, [game(1, 5, posted(-9)), game(2, -1, posted(1))], 0, "A"),
        response(url, [game(2, 4, posted(8)), game(3, 1, None), game(4, 4, posted(2)), game(4, -1, None)], 10, "B"),
        response(url, [game(2, 4, posted(8)), game(3, 1, posted(9)), game(4, 4, posted(2))], 20, "C"),
        response(url, "[{", 1, "D", raw=True),
    ])
    assert rows(monitoring.result_latency(spark, path)) == [(KEY, 3, 2, 720.0, 1140.0, f"{KEY}_qm4")]


def test_late_roster_rows(spark, folder):
    """Team 1 is listed late, 2 in time, 3 late but read again after that, 4 is unknown."""
    games = [match(KEY, 1, side(5, ["frc1", "frc2"]), side(3, ["frc3", "frc4"]))]
    teams, games_url = f"/event/{KEY}/teams/keys", f"/event/{KEY}/matches"
    picks = [{"name": None, "picks": ["frc1", "frc5"]}]
    again = [match(KEY, 1, side(6, ["frc2"]), side(3, ["frc3"]))]
    path = folder(
        [response(teams, ["frc2"], 0, "A"), response(games_url, games, 1, "A"),
         response(f"/event/{KEY}/alliances", picks, 2, "A"), response(games_url, games, 30, "A"),
         response(teams, ["frc1", "frc2", "frc3", "frc4", "frc5"], 20, "B"), response(games_url, again, 40, "B"),
         response(teams, ["frc1"], 50, "C")],
        teams=[{"key": f"frc{n}", "team_number": n} for n in (1, 2, 3, 5)],
        event_teams=[{"event_key": KEY, "team_key": "frc5"}],
    )
    assert rows(monitoring.late_roster_rows(spark, path)) == [
        ("alliance_teams", KEY, "frc1", "Alliance 1", at(3), at(21)),
        ("match_alliance_teams", KEY, "frc1", f"{KEY}_qm1|red", at(2), at(21)),
    ]
