"""The live stream equals the landing days applied one by one, also across a restart.

The feed, the stored event, teams and roster are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq

from feed_builder import match, side
from pitwall.operators import scope as S
from pitwall.plans.sync import STEPS_EVENTS, run_sync
from pitwall.schemas import TABLES
from pitwall.sources.tables import Warehouse, names_in
from pitwall.streaming.live import start_live_stream
from warehouse_builder import EVENT, TEAMS, seed

UTC = dt.timezone.utc
SCHEMA = pa.schema([
    ("endpoint", pa.string()), ("status", pa.int32()), ("etag", pa.string()),
    ("body", pa.string()), ("fetched_at", pa.timestamp("us", tz="UTC")),
    ("landed_at", pa.timestamp("us", tz="UTC")),
])


def ts(day, hour, minute=0):
    return dt.datetime(2026, 3, day, hour, minute, tzinfo=UTC)


def row(endpoint, body, etag, fetched, landed):
    return {"endpoint": endpoint, "status": 200, "etag": etag, "body": json.dumps(body),
            "fetched_at": fetched, "landed_at": landed}


def qm(n, red_score, blue_score):
    return match(EVENT, n, side(red_score, TEAMS[:3]), side(blue_score, TEAMS[3:]))


# Rows by landing day, in landing order.
DAYS = [
    [row(f"/event/{EVENT}/teams/keys", TEAMS, "R1", ts(1, 9), ts(1, 9, 1)),
     row(f"/event/{EVENT}/matches", [qm(1, 10, 20)], "A", ts(1, 10), ts(1, 10, 1))],
    [row(f"/event/{EVENT}/matches", [qm(1, 30, 20), qm(2, 5, 6)], "B", ts(2, 10), ts(2, 10, 1)),
     row(f"/event/{EVENT}/rankings",
         {"rankings": [{"team_key": "frc1", "rank": 1, "matches_played": 2, "dq": 0,
                        "record": {"wins": 2, "losses": 0, "ties": 0}}],
          "extra_stats_info": [], "sort_order_info": [{"name": "RS", "precision": 2}]},
         "K1", ts(2, 11), ts(2, 11, 1))],
    # Lands late: fetched before the token already applied for the endpoint.
    [row(f"/event/{EVENT}/matches", [qm(1, 99, 99)], "Z", ts(1, 11), ts(3, 20))],
    # The event is over by then: nothing is live.
    [row(f"/event/{EVENT}/matches", [qm(1, 0, 0)], "C", ts(10, 10), ts(10, 10, 1))],
]


def land(folder: str, days) -> None:
    os.makedirs(folder, exist_ok=True)
    base = 1_700_000_000 + len(os.listdir(folder)) * 10
    for i, rows in enumerate(days):
        path = os.path.join(folder, f"day-{base + i}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema=SCHEMA), path)
        os.utime(path, (base + i, base + i))


def snapshot(wh: Warehouse):
    return {t: sorted(map(tuple, wh.read(t).collect()), key=repr) for t in TABLES}


def run_stream(spark, landing, wh, checkpoint):
    q = start_live_stream(spark, landing, wh, checkpoint, available_now=True)
    q.awaitTermination()


def test_stream_equals_batches_and_survives_restart(spark, tmp_path):
    # Batches applied one by one, each at its latest landing time.
    batch_wh = seed(spark)
    for rows in DAYS:
        df = spark.createDataFrame(pa.Table.from_pylist(rows, schema=SCHEMA).to_pandas())
        as_of = max(r["landed_at"] for r in rows).strftime("%Y-%m-%d %H:%M:%S")
        run_sync(spark, df, batch_wh, as_of, S.SyncType.LIVE, STEPS_EVENTS, skip_stale=True)
    expected = snapshot(batch_wh)
    assert len(expected["matches"]) == 2
    scores = {(r[0], r[1]): r[2] for r in expected["match_alliances"]}
    assert scores[(f"{EVENT}_qm1", "red")] == 30  # the late and the after-event rows lost

    stream_wh = seed(spark)
    landing = str(tmp_path / "landing")
    land(landing, DAYS)
    run_stream(spark, landing, stream_wh, str(tmp_path / "ckpt"))
    assert snapshot(stream_wh) == expected

    restart_wh = seed(spark)
    landing2 = str(tmp_path / "landing2")
    land(landing2, DAYS[:2])
    run_stream(spark, landing2, restart_wh, str(tmp_path / "ckpt2"))
    land(landing2, DAYS[2:])
    run_stream(spark, landing2, restart_wh, str(tmp_path / "ckpt2"))
    assert snapshot(restart_wh) == expected


def test_instants_are_utc_and_days_do_not_depend_on_files(spark, tmp_path, monkeypatch):
    """A machine in another zone, and one file with the rows of all days."""
    monkeypatch.setenv("TZ", "America/Los_Angeles")
    time.tzset()
    try:
        wh = seed(spark)
        land(str(tmp_path / "landing"), [[r for day in DAYS for r in day]])
        run_stream(spark, str(tmp_path / "landing"), wh, str(tmp_path / "ckpt"))
        stamps = wh.read("match_alliances").selectExpr(
            "match_key", "alliance_color", "score", "unix_seconds(updated_at) at"
        ).collect()
    finally:
        monkeypatch.undo()
        time.tzset()
    found = {(r.match_key, r.alliance_color): (r.score, r["at"]) for r in stamps}
    assert found[f"{EVENT}_qm1", "red"] == (30, int(ts(2, 11, 1).timestamp()))


def test_responses_older_than_an_imported_token_are_ignored(spark, tmp_path):
    """Imported tokens have no fetch time; the time of their last update counts."""
    wh = seed(spark)
    url = f"/event/{EVENT}/matches"
    token = spark.createDataFrame([{"endpoint": url, "etag": "NEW"}], "endpoint string, etag string")
    wh.merge("etags", token, S.as_of_column("2026-03-01 12:00:00"))
    land(str(tmp_path / "landing"), [
        [row(f"/event/{EVENT}/teams/keys", TEAMS, "R", ts(1, 9), ts(1, 9)),
         row(url, [qm(1, 99, 99)], "OLD", ts(1, 11), ts(2, 9))]])
    run_stream(spark, str(tmp_path / "landing"), wh, str(tmp_path / "ckpt"))
    assert wh.count("matches") == 0
    assert {r.etag for r in wh.read("etags").where(f"endpoint = '{url}'").collect()} == {"NEW"}


def test_a_day_may_be_cut_in_any_way(spark, tmp_path):
    """One row a file and a trigger, matches before their roster, an earlier day last."""
    rows = [*DAYS[0][::-1], DAYS[1][0]]
    whole, cut = seed(spark), seed(spark)
    for wh in (whole, cut):
        wh.replace("event_teams", wh.read("event_teams").limit(0))
    land(str(tmp_path / "whole"), [rows])
    run_stream(spark, str(tmp_path / "whole"), whole, str(tmp_path / "c1"))
    assert whole.count("match_alliance_teams") == 12
    for at in (0, 2, 1):
        land(str(tmp_path / "cut"), [[rows[at]]])
        run_stream(spark, str(tmp_path / "cut"), cut, str(tmp_path / "c2"))
    assert snapshot(cut) == snapshot(whole)


def test_rows_of_other_jobs_stay(spark, tmp_path):
    wh = seed(spark)
    land(str(tmp_path / "landing"), [DAYS[0][:1]])
    run_stream(spark, str(tmp_path / "landing"), wh, str(tmp_path / "ckpt"))
    new = spark.createDataFrame([("2026other", "frc1")], "event_key string, team_key string")
    wh.merge("event_teams", new, S.as_of_column("2026-03-01 12:00:00"), insert_only=True)
    land(str(tmp_path / "landing"), [DAYS[0][1:]])
    run_stream(spark, str(tmp_path / "landing"), wh, str(tmp_path / "ckpt"))
    assert (wh.count("event_teams"), wh.count("matches")) == (7, 1)


def test_a_backlog_takes_as_many_turns_as_an_event_has_live_days(spark, tmp_path):
    """Three live days of two events in two turns; both events list one match."""
    other = "2026xyz"
    dates = {"key": other, "start_date": dt.date(2026, 3, 20), "end_date": dt.date(2026, 3, 21)}
    one_by_one, together = seed(spark), seed(spark)
    for wh in (one_by_one, together):
        event = wh.read("events").first().asDict() | dates
        stored = wh.read("events").unionByName(spark.createDataFrame([event], TABLES["events"].stored_schema))
        wh.replace("events", stored)
    late = [row(f"/event/{other}/teams/keys", TEAMS, "S", ts(20, 9), ts(20, 9)),
            row(f"/event/{other}/matches", [qm(1, 7, 7), match(other, 1, side(1, TEAMS[:3]), side(2, TEAMS[3:]))],
                "O", ts(20, 10), ts(20, 11))]
    days = [*DAYS[:2], late, [row("/teams/0", [], "T", ts(30, 9), ts(30, 9))]]
    for rows in days:
        df = spark.createDataFrame(pa.Table.from_pylist(rows, schema=SCHEMA).to_pandas())
        as_of = max(r["landed_at"] for r in rows).strftime("%Y-%m-%d %H:%M:%S")
        run_sync(spark, df, one_by_one, as_of, S.SyncType.LIVE, STEPS_EVENTS, skip_stale=True)
    land(str(tmp_path / "landing"), days)
    run_stream(spark, str(tmp_path / "landing"), together, str(tmp_path / "ckpt"))
    assert snapshot(together) == snapshot(one_by_one)
    scores = {(r.match_key, r.alliance_color): r.score for r in together.read("match_alliances").collect()}
    assert scores[f"{EVENT}_qm1", "red"] == 7
    assert len(names_in(spark, f"{together.root}/_quarantine")) == 2
