"""Response gate inside a sync: quarantine keeps going, fail stops (inputs are made up)."""

from __future__ import annotations

import pytest

from feed_builder import feed, match, response, side
from pitwall.operators import scope as S
from pitwall.plans.sync import RejectedResponse, STEPS_EVENTS, run_sync
from warehouse_builder import EVENT, TEAMS, seed

AS_OF = "2026-03-02 12:00:00"


def bad_and_good(spark):
    good = [match(EVENT, 1, side(10, TEAMS[:3]), side(20, TEAMS[3:]))]
    # Made-up broken rows: a match without a key and a body cut short.
    keyless = [match(EVENT, 2, side(1, TEAMS[:3]), side(2, TEAMS[3:]), key=None)]
    rows = [
        response(f"/event/{EVENT}/matches", good, 0, "A"),
        response(f"/event/{EVENT}/rankings", keyless, 1, "B"),
        response(f"/event/{EVENT}/alliances", '[{"name": "Alli', 2, "C", raw=True),
        response(f"/event/{EVENT}/teams/keys", TEAMS, 3, "D"),
    ]
    bad_match = response(f"/event/{EVENT}/matches", keyless, 5, "E")
    return feed(spark, rows + [bad_match])


def test_quarantine_rejects_whole_responses_and_keeps_their_tokens_out(spark):
    wh = seed(spark)
    run_sync(spark, bad_and_good(spark), wh, AS_OF, S.SyncType.LIVE, STEPS_EVENTS)
    assert [r["key"] for r in wh.read("matches").collect()] == [f"{EVENT}_qm1"]
    tokens = {r["endpoint"]: r["etag"] for r in wh.read("etags").collect()}
    assert tokens[f"/event/{EVENT}/matches"] == "A"
    assert f"/event/{EVENT}/alliances" not in tokens
    quarantined = spark.read.parquet(f"{wh.root}/_quarantine/*/matches")
    assert {r["rule"] for r in quarantined.collect()} == {"required"}


def test_fail_mode_stops_at_the_first_rejection(spark):
    wh = seed(spark)
    with pytest.raises(RejectedResponse):
        run_sync(spark, bad_and_good(spark), wh, AS_OF, S.SyncType.LIVE, STEPS_EVENTS,
                 mode="fail")
