"""Hand-written cases for the traps of the feed semantics (all inputs are made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feed_builder import at, event, feed, match, response, side, team
from pitwall.functions.columns import keep_team_key, team_number_from_key
from pitwall.operators import changes as C
from pitwall.operators import normalize as N
from pitwall.operators import quality as Q
from pitwall.operators import scope as S
from pitwall.operators.filters import keep_events
from pitwall.operators.merge import newest_per_key, upsert
from pitwall.operators.views import semi_event_roster
from pitwall.sources.feed import parsed_responses, usable_responses


def test_team_key_filter_drops_band_suffixes_nulls_and_overflow(spark):
    keys = ["frc9969", "frc9970", "frc9999", "frc10000", "frc254B", None, "frc12\n",
            "frc99999999999", "FRC12"]
    df = spark.createDataFrame([(k,) for k in keys], "team_key string")
    kept = [r[0] for r in df.filter(keep_team_key("team_key")).collect()]
    assert sorted(kept) == ["frc10000", "frc9969"]
    nums = dict(df.select("team_key", team_number_from_key("team_key")).collect())
    assert nums["frc254B"] is None and nums["frc99999999999"] is None and nums["frc12\n"] is None


def test_event_filters_drop_nulls_and_exact_cancelled(spark):
    rows = [("a", 0, "X"), ("b", 7, "X"), ("c", 99, "X"), ("d", None, "X"),
            ("e", 0, "X (Cancelled)"), ("f", 0, "X cancelled"), ("g", 0, None),
            (None, 0, "X"), ("2020cmptx", 0, "X"), ("h", -1, "X"), ("i", 100, "X")]
    df = spark.createDataFrame(rows, "key string, event_type int, name string")
    assert sorted(r[0] for r in keep_events(df).collect()) == ["a", "f"]


def test_activity_uses_local_date_and_one_day_buffer(spark):
    rows = [("n", None), ("e", ""), ("la", "America/Los_Angeles")]
    df = spark.createDataFrame(
        [(k, dt.date(2024, 3, 7), dt.date(2024, 3, 9), z, 2024) for k, z in rows],
        "key string, start_date date, end_date date, timezone string, year int",
    )
    out = dict(
        S.event_activity(df, S.as_of_column("2024-03-06 03:00:00")).select("key", "active")
        .collect()
    )
    assert out == {"n": True, "e": True, "la": False}


def test_scopes_are_disjoint_and_year_within_full(spark):
    rows = [("2024past", "2024-01-01", "2024-01-03", 2024),
            ("2024live", "2024-03-06", "2024-03-08", 2024),
            ("2024future", "2024-05-01", "2024-05-03", 2024),
            ("2023past", "2023-03-01", "2023-03-03", 2023)]
    df = spark.createDataFrame(rows, "key string, s string, e string, year int").select(
        "key", F.to_date("s").alias("start_date"), F.to_date("e").alias("end_date"),
        F.lit(None).cast("string").alias("timezone"), "year",
    )
    scopes = S.event_scopes(df, S.as_of_column("2024-03-06 03:00:00")).collect()
    by = {}
    for r in scopes:
        by.setdefault(r["scope"], set()).add(r["key"])
    assert by["FULL"] == {"2024past", "2024future", "2023past"}
    assert by["LIVE"] == {"2024live"}
    assert by["YEAR"] == {"2024past", "2024future"}


def test_alliance_names_and_pick_gaps(spark):
    body = [
        {"name": "Alliance 1", "picks": ["frc10", "frc11"]},
        {"name": None, "picks": ["frc1", "frc9971", "frc3"]},
        {"name": "Newton", "picks": ["frc5"]},
        {"name": "", "picks": []},
    ]
    usable = usable_responses(feed(spark, [response("/event/2024abc/alliances", body)]),
                              "alliances")
    names = {r["name"]: r["order"] for r in N.normalize_alliances(usable).collect()}
    assert names == {"Alliance 1": 1, "Alliance 2": 2, "Newton": None, "": None}
    picks = N.normalize_alliance_teams(usable).filter(F.col("alliance_name") == "Alliance 2")
    assert sorted((r["team_key"], r["pick_order"]) for r in picks.collect()) == [
        ("frc1", 1), ("frc3", 3)]


def test_upsert_overwrites_with_nulls_and_never_deletes(spark):
    t0, t1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    target = spark.createDataFrame(
        [("a", 1, t0, t0), ("b", 2, t0, t0)],
        "key string, v int, created_at timestamp, updated_at timestamp",
    )
    updates = spark.createDataFrame([("a", None), ("c", 3)], "key string, v int")
    out = {r["key"]: r for r in upsert(target, updates, ["key"], F.lit(t1)).collect()}
    assert out["a"]["v"] is None and out["b"]["v"] == 2 and out["c"]["v"] == 3
    assert out["a"]["created_at"] == t0 and out["a"]["updated_at"] == t1
    assert out["b"]["updated_at"] == t0
    assert out["c"]["created_at"] == t1 and out["c"]["updated_at"] == t1


def test_newest_row_per_key_keeps_rows_only_in_older_versions(spark):
    v1 = [team(1, nickname="old"), team(2)]
    v2 = [team(1, nickname="new")]
    usable = usable_responses(
        feed(spark, [response("/teams/0", v1, 0), response("/teams/0", v2, 10)]), "teams"
    )
    rows = N.table_rows(newest_per_key(N.normalize_teams(usable), ["key"]), "teams")
    got = {r["key"]: r["nickname"] for r in rows.collect()}
    assert got == {"frc1": "new", "frc2": "Team 2"}


def test_changed_responses_compare_with_latest_token_only(spark):
    rows = [response("/teams/0", [team(1)], m, tag)
            for m, tag in [(0, "A"), (1, "B"), (2, "B"), (3, None), (4, "A")]]
    ok = feed(spark, rows + [rows[1]])  # one exact repeat
    etags = spark.createDataFrame([("/teams/0", "A", None)],
                                  "endpoint string, etag string, fetched_at timestamp")
    ids = C.changed_ids(C.response_ids(ok), etags).orderBy("fetched_at").collect()
    assert [r["fetched_at"] for r in ids] == [at(1), at(3), at(4)]
    token = C.token_checkpoint(C.changed_ids(C.response_ids(ok), etags)).first()
    assert token["etag"] == "A"


def test_changed_detection_splits_long_histories_across_buckets(spark):
    # The same endpoint fetched over many hours: the carried token crosses time buckets.
    rows = [response("/teams/0", [team(1)], m * 45, tag)
            for m, tag in enumerate(["A", "A", "B", "B", None, "B", "A", "A", "C"])]
    ids = C.changed_ids(C.response_ids(feed(spark, rows)),
                        spark.createDataFrame([], "endpoint string, etag string"))
    got = sorted(r["fetched_at"] for r in ids.collect())
    assert got == [at(0), at(90), at(180), at(270), at(360)]


def test_paged_scan_stops_at_first_empty_page(spark):
    rows = [
        response("/teams/0", [team(1), team(2)], 0),
        response("/teams/1", None, 1, status=304),
        response("/teams/2", [team(9980)], 2),
        response("/teams/3", [team(3)], 3),
    ]
    usable = usable_responses(feed(spark, rows), "teams")
    kept = N.normalize_teams(usable).groupBy("endpoint", "fetched_at").agg(
        F.count_distinct("pos").alias("n"))
    pages = usable.select("endpoint", "fetched_at", F.col("param").cast("int").alias("page")) \
        .join(kept, ["endpoint", "fetched_at"], "left") \
        .select("endpoint", "fetched_at", "page", F.coalesce("n", F.lit(0)).alias("n_teams"))
    assert [r["page"] for r in C.paged_scan(pages).collect()] == [0]


def test_breakdown_sides(spark):
    m = [match("2024abc", 1, side(1, ["frc1"]), side(2, ["frc2"]), score_breakdown=None),
         match("2024abc", 2, side(1, ["frc1"]), side(2, ["frc2"]), score_breakdown={}),
         match("2024abc", 3, side(1, ["frc1"]), side(2, ["frc2"]),
               score_breakdown={"red": {"a": 1}})]
    usable = usable_responses(feed(spark, [response("/event/2024abc/matches", m)]), "matches")
    got = {(r["match_key"], r["alliance_color"]): r["score_breakdown"]
           for r in N.normalize_match_alliances(usable).collect()}
    assert got[("2024abc_qm3", "red")] == '{"a":1}'
    assert all(v is None for k, v in got.items() if k != ("2024abc_qm3", "red"))


def test_null_empty_and_truncated_bodies(spark):
    rows = [response("/event/2024abc/alliances", None, 0, raw=True),
            response("/event/2024abc/alliances", "null", 1, raw=True),
            response("/event/2024abc/alliances", "[]", 2, raw=True),
            response("/event/2024abc/alliances", '[{"name": "Alli', 3, raw=True)]
    parsed = parsed_responses(feed(spark, rows), "alliances")
    valid = {r["fetched_at"]: r["is_valid"] for r in parsed.collect()}
    assert valid == {at(0): False, at(1): True, at(2): True, at(3): False}
    assert N.normalize_alliances(parsed.filter("is_valid")).count() == 0


def test_roster_filter_keeps_matches_and_sides(spark):
    m = [match("2024abc", 1, side(5, ["frc1", "frc2"]), side(6, ["frc3"]))]
    usable = usable_responses(feed(spark, [response("/event/2024abc/matches", m)]), "matches")
    roster = spark.createDataFrame([], "event_key string, team_key string")
    assert N.normalize_matches(usable).count() == 1
    assert N.normalize_match_alliances(usable).count() == 2
    assert semi_event_roster(N.normalize_match_alliance_teams(usable), roster).count() == 0


def test_times_sentinels_and_flags(spark):
    m = [match("2024abc", 1, side(-1, ["frc1", "frc2"], surrogates=None, dqs=["frc2"]),
               side(-1, ["frc3"]), winning_alliance="")]
    usable = usable_responses(feed(spark, [response("/event/2024abc/matches", m)]), "matches")
    head = N.normalize_matches(usable).first()
    assert head["time"] == dt.datetime(2024, 3, 9, 15, 59, 59)
    assert head["winning_alliance"] == ""
    assert {r["score"] for r in N.normalize_match_alliances(usable).collect()} == {-1}
    flags = {r["team_key"]: (r["is_surrogate"], r["is_dq"])
             for r in N.normalize_match_alliance_teams(usable).collect()}
    assert flags == {"frc1": (False, False), "frc2": (False, True), "frc3": (False, False)}


def test_checks_block_required_but_only_report_ranges_and_patterns(spark):
    rows = [response("/teams/0", [team(1, rookie_year=1980)], 0),
            response("/teams/1", [team(2, nickname=None)], 1)]
    usable = usable_responses(feed(spark, rows), "teams")
    tagged = {"teams": N.normalize_teams(usable)}
    v = Q.own_violations(tagged, ("required", "pattern", "range", "primary_key"))
    got = {(r["endpoint"], r["rule"], r["column_name"]) for r in v.collect()}
    assert got == {("/teams/0", "range", "rookie_year"), ("/teams/1", "required", "nickname")}
    ids = usable.select("endpoint", "fetched_at")
    blocked = v.filter(F.col("rule").isin(*Q.BLOCKING_RULES))
    gate = {r["endpoint"]: r["accepted"] for r in Q.gate_responses(ids, blocked, v).collect()}
    assert gate == {"/teams/0": True, "/teams/1": False}


def test_match_key_pattern(spark):
    keys = ["2024abc_qm1", "2024abc_sf2m1", "2024abc_x1", "2024abc_qm1\n"]
    m = [match("2024abc", i + 1, side(1, []), side(1, []), key=k) for i, k in enumerate(keys)]
    usable = usable_responses(feed(spark, [response("/event/2024abc/matches", m)]), "matches")
    v = Q.check_rows(N.normalize_matches(usable), "matches", ("pattern",)).filter(
        F.col("column_name") == "key")
    assert sorted(r["value"] for r in v.collect()) == ["2024abc_qm1\n", "2024abc_x1"]


def test_key_listed_twice_in_one_response(spark):
    m = [match("2024abc", 1, side(1, ["frc1"]), side(2, ["frc2"])),
         match("2024abc", 1, side(3, ["frc1"]), side(4, ["frc2"]))]
    rows = [response("/event/2024abc/matches", m, 0)]
    usable = usable_responses(feed(spark, rows + rows), "matches")  # plus an exact repeat
    v = Q.check_primary_keys(N.normalize_matches(usable), "matches").collect()
    assert len(v) == 1 and v[0]["value"] == "2"
    newest = newest_per_key(N.normalize_match_alliances(usable), ["match_key", "alliance_color"])
    assert {r["alliance_color"]: r["score"] for r in newest.collect()} == {"red": 3, "blue": 4}


def test_events_normalizer_parses_dates_and_districts(spark):
    body = [event("2024abc", "2024-03-07", "2024-02-30",
                  district={"key": "2024ne", "abbreviation": "NE", "display_name": "New E",
                            "year": 2024}),
            event("2024def", "2024-03-07", "2024-03-09", event_type=99)]
    usable = usable_responses(feed(spark, [response("/events/2024", body)]), "events")
    ev = N.normalize_events(usable).collect()
    assert len(ev) == 1 and ev[0]["district_key"] == "2024ne"
    assert ev[0]["start_date"] == dt.date(2024, 3, 7) and ev[0]["end_date"] is None
    assert [r["key"] for r in N.normalize_event_districts(usable).collect()] == ["2024ne"]


def test_shared_district_is_not_a_repeated_key_but_two_spellings_are(spark):
    ne = {"key": "2024ne", "abbreviation": "NE", "display_name": "New E", "year": 2024}
    other = dict(ne, display_name="New England")
    same = [event("2024abc", "2024-03-07", "2024-03-09", district=ne),
            event("2024def", "2024-03-14", "2024-03-16", district=ne)]
    spelled = [event("2024ghi", "2024-03-07", "2024-03-09", district=ne),
               event("2024jkl", "2024-03-14", "2024-03-16", district=other)]
    rows = [response("/events/2024", same, 0), response("/events/2023", spelled, 1)]
    usable = usable_responses(feed(spark, rows), "events")
    v = Q.check_primary_keys(N.normalize_event_districts(usable), "event_districts").collect()
    assert [(r["endpoint"], r["value"]) for r in v] == [("/events/2023", "2")]
