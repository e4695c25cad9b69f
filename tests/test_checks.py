"""The response gate and its rules on made-up feeds, with results written out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feed_builder import event, feed, match, response, side, team
from pitwall.functions.columns import local_date
from pitwall.operators import quality as Q
from pitwall.plans import checks
from pitwall.schemas import TABLES
from pitwall.sources.feed import parsed_responses
from warehouse_builder import EVENT, TEAMS, seed

GOOD = [match(EVENT, 1, side(10, TEAMS[:3]), side(20, TEAMS[3:]))]


def validate(spark, folder, *rows, mode="quarantine"):
    out = checks.validate(spark, feed(spark, list(rows)), seed(spark).read, str(folder), mode)
    found = {(r.endpoint, r.fetched_at.minute): (r.accepted, r.n_violations) for r in out.collect()}
    written = spark.read.parquet(f"{folder}/violations").collect()
    return found, sorted((r.table_name, r.rule, r.column_name, r.value) for r in written)


@pytest.mark.parametrize("body", ['[]}garbage', '["frc1"]}x', 'null,"x":1', '[{"key": "a', ""])
@pytest.mark.parametrize("kind,endpoint", [
    ("teams", "/teams/0"), ("events", "/events/2026"), ("event_teams", "/event/x/teams/keys"),
    ("matches", "/event/x/matches"), ("rankings", "/event/x/rankings"),
    ("alliances", "/event/x/alliances"),
])
def test_text_that_is_not_one_document_is_invalid(spark, kind, endpoint, body):
    rows = feed(spark, [response(endpoint, body, 0, "A", raw=True), response(endpoint, None, 1, "B")])
    valid = {r.fetched_at.minute: r.is_valid for r in parsed_responses(rows, kind).collect()}
    assert valid == {0: False, 1: True}


def test_each_rule_and_both_tables(spark, tmp_path):
    matches = f"/event/{EVENT}/matches"
    labels = {"rankings": [], "extra_stats_info": [{"name": "a", "precision": -1}] * 2,
              "sort_order_info": [{"name": "b", "precision": -1}]}
    unknown = match("2026zzz", 1, side(1, []), side(2, []))
    found, violations = validate(
        spark, tmp_path,
        response(matches, GOOD, 0, "A"),
        response(matches, GOOD + GOOD, 1, "B"),
        response(matches, [match(EVENT, 2, side(1, []), side(2, []), match_number=None)], 2, "C"),
        response("/event/2026zzz/matches", [unknown], 3, "D"),
        response(f"/event/{EVENT}/rankings", labels, 4, "E"),
        response("/teams/0", [team(1, rookie_year=1900)], 5, "F"),
        response(f"/event/{EVENT}/alliances", "[{", 6, "G", raw=True),
    )
    assert found[matches, 0] == (True, 0)
    assert not found[matches, 1][0] and not found[matches, 2][0]
    assert not found["/event/2026zzz/matches", 3][0]
    assert found[f"/event/{EVENT}/rankings", 4] == (True, 3)
    assert found["/teams/0", 5] == (True, 1)
    assert found[f"/event/{EVENT}/alliances", 6] == (False, 0)
    assert ("matches", "primary_key", "key", "2") in violations
    assert ("matches", "required", "match_number", None) in violations
    assert ("matches", "foreign_key", "event_key", "2026zzz") in violations
    assert ("teams", "range", "rookie_year", "1900") in violations
    assert len([v for v in violations if v[2].endswith("precision")]) == 3
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == 4


def test_rejections_cascade(spark, tmp_path):
    """The parent's response is rejected, so the division that names it goes too."""
    parent = event("2026par", "2026-03-01", "2026-03-02")
    child = event("2026div", "2026-03-01", "2026-03-02", parent_event_key="2026par")
    other = event("2026oth", "2026-03-01", "2026-03-02", parent_event_key="2026div")
    found, _ = validate(
        spark, tmp_path,
        response("/events/2026", [parent, parent], 0, "A"),
        response("/events/2025", [child], 1, "B"),
        response("/events/2024", [other], 2, "C"),
        response("/events/2023", [event("2023abc", "2023-03-01", "2023-03-02")], 3, "D"),
    )
    assert [found[f"/events/{y}", m][0] for m, y in enumerate((2026, 2025, 2024, 2023))] == [
        False, False, False, True]


def test_parents_of_the_same_element_are_never_open(spark, tmp_path):
    """Sides, slots and picks that are not stored yet leave nothing to search."""
    one_sided = match(EVENT, 2, side(1, TEAMS[:3]), None)
    rows = [response(f"/event/{EVENT}/matches", [*GOOD, one_sided], 0, "A"),
            response(f"/event/{EVENT}/alliances", [{"name": None, "picks": TEAMS[:3]}, {"picks": TEAMS[3:]}], 1, "B")]
    tagged = checks.tagged_tables(checks.parse_feed(feed(spark, rows), checks.Keeper(spark, f"{tmp_path}/parsed")))
    for table, child in tagged.items():
        for ref in (r for r in TABLES[table].references if r.same_element):
            parents = tagged[ref.parent].select("endpoint", "fetched_at", *ref.parent_columns)
            names = ["endpoint", "fetched_at", *ref.columns]
            assert not child.isEmpty() and child.join(parents.toDF(*names), names, "left_anti").isEmpty()
    validate(spark, tmp_path, *rows)
    assert spark.read.parquet(f"{tmp_path}/steps/*-open-references").isEmpty()


def test_rows_of_a_response_share_the_search_for_a_parent(spark, tmp_path):
    """Three matches of an unknown event are three violations, but only one parent to look for."""
    url = "/event/2026zzz/matches"
    unknown = [match("2026zzz", n, side(1, []), side(2, [])) for n in (1, 2, 3)]
    found, violations = validate(spark, tmp_path, response(url, unknown, 0, "A"))
    assert found == {(url, 0): (False, 3)}
    assert violations == [("matches", "foreign_key", "event_key", "2026zzz")] * 3
    searched = spark.read.parquet(f"{tmp_path}/steps/*-unanswered").distinct().collect()
    assert [(r.parent, r.value, r.endpoint) for r in searched] == [("events", "2026zzz", url)]
    assert spark.read.parquet(f"{tmp_path}/steps/*-asked").count() == 1


def test_only_rows_that_break_a_rule_are_compared_with_the_roster(spark, tmp_path):
    """The other slots and standings are never moved between tasks, however long the roster is."""
    stranger = "frc77"
    twice = [match(EVENT, n, side(1, [team, team]), side(2, [])) for n, team in enumerate((TEAMS[0], stranger), 1)]
    rows = [response(f"/event/{EVENT}/matches", twice, 0, "A")]
    roster = seed(spark).read("event_teams")
    parsed = checks.parse_feed(feed(spark, rows), checks.Keeper(spark, str(tmp_path)), ["matches", "rankings"])
    tagged = checks.tagged_tables(parsed, roster)
    for table, pattern in {"match_alliance_teams": "(red|blue)", "rankings": r"\d{4}[a-z0-9]+"}.items():
        found = Q.check_rows(tagged[table], table, ("pattern",))
        _, join, below = found._jdf.queryExecution().optimizedPlan().toString().partition("Join LeftSemi")
        assert join and pattern in below
    suspects = checks.tagged_tables(checks.repeating_responses(parsed), roster)
    found = Q.own_violations(tagged, ("primary_key",), suspects).collect()
    assert [(v.table_name, v.pos, v.value) for v in found] == [("match_alliance_teams", 0, "2")]


def test_fail_mode_raises(spark, tmp_path):
    with pytest.raises(checks.RejectedResponse):
        validate(spark, tmp_path, response("/teams/0", "[{", 0, "A", raw=True), mode="fail")


def test_local_dates_do_not_depend_on_the_session(spark):
    rows = spark.createDataFrame([(None,), ("",), ("Asia/Tokyo",), ("America/Los_Angeles",)], "zone string")
    instant = F.timestamp_micros(F.lit(1_773_511_200_000_000))  # 2026-03-14 18:00 UTC
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            days = [r[0].day for r in rows.select(local_date(instant, "zone")).collect()]
            assert days == [14, 14, 15, 14]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
