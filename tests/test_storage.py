"""Stored tables survive a stop, keep odd keys and rewrite only what a merge touches."""

from __future__ import annotations

import datetime as dt

import pytest

from feed_builder import feed, match, response, side
from pitwall.operators import scope as S
from pitwall.plans.sync import STEPS_EVENTS, run_sync
from pitwall.schemas import TABLES
from pitwall.session import new_work_dir
from pitwall.sources.tables import Warehouse
from warehouse_builder import EVENT, TEAMS, seed

AS_OF = "2026-03-02 12:00:00"
T0 = dt.datetime(2026, 1, 1)


def rows(spark, table, *values):
    """Made-up rows of a table with only the given columns filled."""
    full = [dict.fromkeys(TABLES[table].stored_schema.fieldNames()) | v for v in values]
    return spark.createDataFrame(full, TABLES[table].stored_schema)


def keys(warehouse, table):
    return sorted(r[0] for r in warehouse.read(table).select(TABLES[table].key[0]).collect())


def test_keys_without_a_season_stay(spark):
    wh = Warehouse(spark, new_work_dir(spark, "storage"))
    wh.merge("matches", rows(spark, "matches", {"key": "abc_qm1", "event_key": "abc"}), S.as_of_column(AS_OF))
    wh.merge("matches", rows(spark, "matches", {"key": "abc_qm2", "event_key": "abc"}), S.as_of_column(AS_OF))
    assert keys(wh, "matches") == ["abc_qm1", "abc_qm2"]


def test_replace_leaves_no_older_rows(spark):
    wh = Warehouse(spark, new_work_dir(spark, "storage"))
    wh.replace("matches", rows(spark, "matches", {"key": "2024abc_qm1"}))
    wh.replace("matches", rows(spark, "matches", {"key": "2025abc_qm1"}))
    assert keys(wh, "matches") == ["2025abc_qm1"]


def test_untouched_parts_keep_their_files(spark):
    wh = Warehouse(spark, new_work_dir(spark, "storage"))
    stored = [{"key": f"2026e{i}_qm1"} for i in range(20)] + [{"key": "2025abc_qm1"}]
    wh.replace("matches", rows(spark, "matches", *stored))
    before = set(wh.read("matches").inputFiles())
    wh.merge("matches", rows(spark, "matches", {"key": "2026e3_qm2"}), S.as_of_column(AS_OF))
    after = set(wh.read("matches").inputFiles())
    assert wh.count("matches") == 22
    assert len(before & after) >= len(before) - 2
    assert before - after


@pytest.mark.parametrize("table", ["teams", "event_districts", "etags", "matches"])
def test_a_stop_during_a_write_keeps_the_table(spark, monkeypatch, table):
    column = TABLES[table].key[0]
    wh = Warehouse(spark, new_work_dir(spark, "storage"))
    wh.replace(table, rows(spark, table, *[{column: f"2026{c}"} for c in "abc"]))

    def stop(*_):
        raise RuntimeError("made-up stop after the files are written")

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "_publish", stop)
        with pytest.raises(RuntimeError):
            wh.merge(table, rows(spark, table, {column: "2026d"}), S.as_of_column(AS_OF))
    assert keys(wh, table) == ["2026a", "2026b", "2026c"]
    wh.merge(table, rows(spark, table, {column: "2026d"}), S.as_of_column(AS_OF))
    assert keys(wh, table) == ["2026a", "2026b", "2026c", "2026d"]


def test_two_writers_from_one_version_cannot_both_finish(spark):
    wh = Warehouse(spark, new_work_dir(spark, "storage"))
    wh.replace("teams", rows(spark, "teams", {"key": "frc1"}))
    other = Warehouse(spark, wh.root)
    with pytest.raises(RuntimeError):
        with wh.one_commit():
            other.replace("teams", rows(spark, "teams", {"key": "frc2"}))
            wh.replace("teams", rows(spark, "teams", {"key": "frc3"}))
    assert keys(wh, "teams") == ["frc2"]


def test_merges_without_rows(spark):
    """Also into a table without rows, again and again."""
    wh = Warehouse(spark, new_work_dir(spark, "storage"))
    none = rows(spark, "teams", {"key": "frc1"}).limit(0)
    for _ in range(30):
        assert wh.merge("teams", none, S.as_of_column(AS_OF), parts=["all"]) == 0
    assert wh.count("teams") == 0


def test_tables_of_a_step_appear_together(spark, monkeypatch):
    """A stop between two tables shows none of them; a rerun ends with all."""
    wh = seed(spark)
    wh.keep_history = True
    matches = [match(EVENT, 1, side(10, TEAMS[:3]), side(20, TEAMS[3:]))]
    resp = feed(spark, [response(f"/event/{EVENT}/matches", matches, 0, "A")])
    before = wh.versions()
    merge = Warehouse.merge

    def stop(self, table, *args, **kwargs):
        if table == "match_alliance_teams":
            assert self.count("matches") == 1 and Warehouse(spark, wh.root).count("matches") == 0
            raise RuntimeError("made-up stop between two tables")
        return merge(self, table, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "merge", stop)
        with pytest.raises(RuntimeError):
            run_sync(spark, resp, wh, AS_OF, S.SyncType.LIVE, ("matches",))
    assert wh.versions() == before and wh.count("matches") == 0
    run_sync(spark, resp, wh, AS_OF, S.SyncType.LIVE, ("matches",))
    assert [wh.count(t) for t in ("matches", "match_alliances", "match_alliance_teams", "etags")] == [1, 2, 6, 1]
    old = wh.at(before[-1])
    assert [old.count(t) for t in ("teams", "matches", "etags")] == [6, 0, 0]


def test_a_sync_leaves_no_intermediate_results(spark):
    wh = seed(spark)
    matches = [match(EVENT, 1, side(10, TEAMS[:3]), side(20, TEAMS[3:]))]
    resp = feed(spark, [response(f"/event/{EVENT}/matches", matches, 0, "A")])
    run_sync(spark, resp, wh, "2026-03-02 12:00:00", S.SyncType.LIVE, STEPS_EVENTS)
    assert wh.count("matches") == 1
    from pitwall.sources.tables import names_in

    assert names_in(spark, f"{wh.root}/_runs") == []
