"""Reports over small made-up data folders, with the expected rows written out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from feed_builder import at, event, match, response, side, team
from pitwall.plans import checks, feed_reports, stored_reports, sync


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns or df.columns).collect()), key=repr)


def standing(team_key, orders=None, extra=None):
    return {"team_key": team_key, "rank": 1, "matches_played": 1, "dq": 0, "sort_orders": orders,
            "extra_stats": extra, "record": {"wins": 1, "losses": 0, "ties": 0}}


def rankings(standings, orders=(), extra=()):
    labels = lambda names: [{"name": n, "precision": i} for i, n in enumerate(names)]
    return {"rankings": standings, "sort_order_info": labels(orders), "extra_stats_info": labels(extra)}


def test_envelope_and_labels(spark, folder):
    url = "/event/2026abc/rankings"
    path = folder([
        response(url, rankings([standing("frc1", [9.0], [1.0])], ["old"], ["old"]), 0, "A"),
        response(url, rankings([standing("frc1", [1.5, 2.0], [7.0, None]), standing("frc2", None, [])],
                               ["RS"], ["RP"]), 1, "B"),
        response(url, None, 2, "C"),
    ])
    envelope = feed_reports.scan_json_envelope(spark, path)
    assert rows(envelope.where("part = 'header'"), "n_labels") == [(1,), (1,)]
    assert rows(envelope.where("part = 'detail'"), "pos", "team_key") == [
        (0, "frc1"), (0, "frc1"), (1, "frc2")]
    assert rows(feed_reports.join_extra_stats_labels(spark, path)) == [
        ("2026abc", "frc1", 0, 7.0, "RP", 0), ("2026abc", "frc1", 1, None, None, None)]


def test_ranking_labels(spark, folder):
    path = folder([response("/event/2026abc/rankings",
                            rankings([standing("frc1", [1.5, 2.0])], ["RS"]), 0, "A")])
    assert rows(feed_reports.join_ranking_labels(spark, path)) == [
        ("2026abc", "frc1", 0, 1.5, "RS"), ("2026abc", "frc1", 1, 2.0, None)]


def test_dropped_null_keys_and_district_fields(spark, folder):
    district = {"key": "2026ne", "year": 2026, "abbreviation": "ne", "display_name": "NE"}
    events = [
        event("2026abc", "2026-03-01", "2026-03-02"),
        event("2026def", "2026-03-01", "2026-03-02", district=district),
        event("2026ghi", "2026-03-01", "2026-03-02", event_type=99),
    ]
    picks = [{"name": None, "picks": ["frc1", None], "declines": []}]
    path = folder([
        response("/events/2026", events, 0, "A"),
        response("/event/2026abc/teams/keys", ["frc1", None, None], 1, "B"),
        response("/event/2026abc/matches", [match("2026abc", 1, side(1, ["frc1", None]), side(2, []))], 2, "C"),
        response("/event/2026abc/alliances", picks, 3, "D"),
    ])
    assert rows(feed_reports.drop_null_keys(spark, path)) == [
        ("alliances", 1), ("event_teams", 2), ("events", 1), ("matches", 1)]
    assert rows(feed_reports.struct_fields(spark, path), "pos", "district_key", "district_year") == [
        (0, None, None), (1, "2026ne", 2026), (2, None, None)]
    assert rows(feed_reports.endpoint_path(spark, path), "kind", "param") == [
        ("alliances", "2026abc"), ("event_teams", "2026abc"), ("events", "2026"), ("matches", "2026abc")]


def test_load_counts(spark, folder):
    url = "/event/2026abc/matches"
    games = [match("2026abc", 1, side(1, ["frc1", "frc9970", None]), side(2, ["frc2", "frc3B"])),
             match("2026abc", 2, side(-1, []), None)]
    path = folder([response(url, games, 0, "A"), response(url, games, 0, "A"), response(url, None, 1, "B")])
    assert rows(feed_reports.load_counts(spark, path), "fetched_at", "table_name", "n") == sorted([
        (at(0), "matches", 2), (at(0), "match_alliances", 4), (at(0), "match_alliance_teams", 2),
        (at(1), "matches", 0), (at(1), "match_alliances", 0), (at(1), "match_alliance_teams", 0),
    ], key=repr)


def test_year_sync(spark, folder):
    """This season's finished event is refreshed; last season's is left alone."""
    over = {"start_date": dt.date(2026, 2, 1), "end_date": dt.date(2026, 2, 2)}
    path = folder(
        [response("/teams/0", [team(1)], 0, "A"), response("/teams/1", [], 0, "A"),
         response("/event/2026abc/teams/keys", ["frc1"], 1, "B"),
         response("/event/2026abc/matches", [match("2026abc", 1, side(1, ["frc1"]), side(2, ["frc7"]))], 2, "C"),
         response("/event/2025abc/matches", [match("2025abc", 1, side(1, []), side(2, []))], 3, "D")],
        events=[{"key": "2026abc", "year": 2026} | over, {"key": "2025abc", "year": 2025} | over],
    )
    found = {name: (after, touched) for name, after, touched in rows(sync.year_sync(spark, path))}
    assert found["teams"] == found["event_teams"] == found["matches"] == (1, 1)
    assert found["match_alliances"] == (2, 2) and found["match_alliance_teams"] == (1, 1)
    assert found["etags"] == (3, 3)


def test_team_event_history(spark, folder):
    pair = lambda t: {"event_key": "2026abc", "team_key": t}
    path = folder(
        [],
        events=[{"key": "2026abc", "name": "Made up", "start_date": dt.date(2026, 3, 1)}],
        event_teams=[pair("frc1"), pair("frc2"), pair("frc3"), pair("frc4"), {"event_key": "2026zzz", "team_key": "frc1"}],
        rankings=[pair("frc1") | {"rank": 3, "wins": 2, "losses": 1, "ties": 0}, pair("frc9") | {"rank": 1}],
        alliances=[{"event_key": "2026abc", "name": n, "backup_in": t} for n, t in (("B", "frc3"), ("A", "frc3"), ("C", "frc2"))],
        alliance_teams=[pair("frc1") | {"alliance_name": "B", "pick_order": 1}, pair("frc2") | {"alliance_name": "A", "pick_order": 2},
                        pair("frc2") | {"alliance_name": "B", "pick_order": 3}],
    )
    found = stored_reports.team_event_history(spark, path)
    assert rows(found, "team_key", "event_name", "rank", "alliance_name", "alliance_role", "pick_order") == [
        ("frc1", "Made up", 3, "B", "captain", 1),
        ("frc1", None, None, None, None, None),
        ("frc2", "Made up", None, "A", "pick", 2),
        ("frc3", "Made up", None, "A", "backup", None),
        ("frc4", "Made up", None, None, None, None),
    ]


def test_stale_responses(spark, folder):
    url = "/teams/0"

    def landed(fetched, landing, body="[]"):
        return (url, 200, f"T{fetched}", body, at(fetched), at(landing))

    path = folder([
        landed(10, 11), landed(5, 20), landed(5, 20), landed(3, 200), landed(30, 199), landed(8, 11),
        landed(40, 12, "[{"), landed(50, 300),
    ])
    assert rows(checks.stale_responses(spark, path)) == [(url, at(0).date(), 2, 27 * 60.0)]


def test_quarantine_report_counts_each_response_once(spark, folder):
    games = [match("2026abc", 1, side(1, []), side(2, []))]
    over = {"start_date": dt.date(2026, 2, 1), "end_date": dt.date(2026, 2, 2)}
    path = folder(
        [response("/event/2026abc/matches", games + games, 0, "A"), response("/teams/0", [team(1)], 0, "B"),
         response("/event/2026abc/alliances", "[{", 1, "C", raw=True),
         # a page with nothing but a broken response, and one whose broken rows were mended later
         response("/teams/1", "[{", 0, "D", raw=True), response("/teams/2", [team(2), team(2)], 0, "E"),
         response("/teams/2", [team(2)], 5, "F"), response("/teams/3", [], 0, "G"),
         response("/teams/4", "[{", 0, "H", raw=True)],
        events=[{"key": "2026abc", "year": 2026} | over],
    )
    found = {r.endpoint: r for r in sync.quarantine_report(spark, path).collect()}
    repeated = found["/event/2026abc/matches"]
    assert (repeated.n_violations, repeated.rules) == (3, ["primary_key"])
    assert sorted(v.row_key for v in repeated.violations) == ["2026abc_qm1", "2026abc_qm1|blue", "2026abc_qm1|red"]
    assert found["/event/2026abc/alliances"].rules == ["invalid_json"]
    assert found["/teams/1"].rules == ["invalid_json"]
    assert len(found) == 3


def game(n, red, blue, event_key="2026abc", level="qm"):
    """Stored rows of one made-up match: header, sides and slots; a side is (score, teams)."""
    key = f"{event_key}_{level}{n}"
    header = {"key": key, "event_key": event_key, "comp_level": level, "actual_time": at(n)}
    both = [("red", *red), ("blue", *blue)]
    sides = [{"match_key": key, "alliance_color": c, "score": s} for c, s, _ in both]
    slots = [{"match_key": key, "alliance_color": c, "team_key": t} for c, _, teams in both for t in teams]
    return header, sides, slots


def stored_games(*games):
    return {
        "matches": [g[0] for g in games],
        "match_alliances": [s for g in games for s in g[1]],
        "match_alliance_teams": [s for g in games for s in g[2]],
    }


def test_contributions_add_up_to_the_scores(spark, folder):
    """Scores made of fixed points per team give those points back; the rest is left out."""
    points = {"a": 10, "b": 25, "c": -3, "d": 40}
    pairs = ["ab", "cd", "ac", "bd", "ad", "bc"]
    sides = [(sum(points[t] for t in pair), list(pair)) for pair in pairs]
    path = folder([], **stored_games(
        *(game(n, sides[2 * n], sides[2 * n + 1]) for n in range(3)),
        game(7, (-1, ["a"]), (5, ["b"])),
        game(8, (900, ["a"]), (5, []), level="f"),
        game(1, (30, ["x", "y"]), (8, []), event_key="2026tie"),
    ))
    found = {(e, t): (n, p) for e, t, n, p in rows(stored_reports.team_contributions(spark, path))}
    for team_key, value in points.items():
        assert found.pop(("2026abc", team_key)) == (3, pytest.approx(value))
    assert found == {("2026tie", t): (1, pytest.approx(15)) for t in "xy"}


def test_skill_follows_results_in_order(spark, folder):
    path = folder(
        [],
        events=[{"key": "2026abc", "year": 2026}],
        **stored_games(
            game(1, (10, ["a"]), (5, ["b"])), game(2, (7, ["a"]), (7, ["c"])),
            game(3, (1, ["a", "b"]), (2, ["b"])), game(4, (1, ["d"]), (2, [])),
            game(5, (1, ["e"]), (2, ["f"]), event_key="2026zzz"),
        ),
    )
    found = {t: (n, m, s) for t, _, n, m, s in rows(stored_reports.season_skill_ratings(spark, path))}
    # The first match by hand: equal teams, so each is expected to win half.
    variance = (25 / 3) ** 2 + (25 / 300) ** 2
    spread = (2 * variance + 2 * (25 / 6) ** 2) ** 0.5
    lost = 25 - variance / spread / 2
    left = variance * (1 - variance / spread**2 * variance**0.5 / spread / 4)
    assert found["b"] == (1, pytest.approx(lost), pytest.approx(left**0.5))
    assert found["a"][0] == 2 and found["a"][1] > 25 > lost
    assert set(found) == {"a", "b", "c"} and found["c"][1] > 25


def test_standings_history(spark, folder):
    def fetched(minute, rank, landed=None):
        body = rankings([standing("frc1") | {"rank": rank}, standing("frc9970")])
        row = response("/event/2026abc/rankings", body, minute, f"T{minute}{rank}")
        return (*row[:5], at(landed or minute + 1))

    none = response("/event/2026abc/rankings", None, 4, "N")
    path = folder([fetched(1, 5), fetched(2, 5), fetched(3, 2, 90), fetched(3, 8, 4), none, fetched(5, 5), fetched(6, 5)])
    found = feed_reports.standings_history(spark, path)
    assert rows(found, "team_key", "valid_from", "valid_to", "rank", "wins") == [
        ("frc1", at(1), at(3), 5, 1), ("frc1", at(3), at(5), 2, 1), ("frc1", at(5), None, 5, 1)]


def test_table_drift(spark, folder):
    games = [match("2026abc", n, side(n, ["frc1"]), side(9, ["frc2"]), score_breakdown={"red": {"a": 1, "b": 2}, "blue": {}})
             for n in (1, 2)]
    stored = stored_games(game(1, (1, ["frc1"]), (8, [])), game(9, (1, []), (2, [])))
    stored["match_alliances"][0]["score_breakdown"] = '{"b": 2.0, "a": 1}'
    stored["match_alliances"][1]["score_breakdown"] = "{}"
    path = folder([response("/event/2026abc/matches", games, 0, "A")],
                  event_teams=[{"event_key": "2026abc", "team_key": "frc1"}], **stored)
    found = {name: counts for name, *counts in rows(feed_reports.table_drift(spark, path))}
    assert found["match_alliances"] == [1, 1, 2, 2]
    assert found["matches"] == [0, 1, 1, 1]
    assert found["event_teams"] == [0, 0, 0, 1]
    assert found["teams"] == [0, 0, 0, 0] and len(found) == 10
