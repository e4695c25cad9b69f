"""Sync jobs over the smallest data folder: replay, integrity and recovery."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from pitwall.operators import scope as S
from pitwall.plans import sync as Y
from pitwall.plans.inputs import responses
from pitwall.schemas import TABLES
from pitwall.session import new_work_dir
from pitwall.sources.tables import Warehouse, import_tables

AS_OF = "2026-03-14 18:00:00"


def snapshot(wh: Warehouse) -> dict[str, list]:
    return {t: sorted(map(tuple, wh.read(t).collect()), key=repr) for t in TABLES}


def fresh(spark, data_dir) -> Warehouse:
    wh = Warehouse(spark, new_work_dir(spark, f"test-{uuid.uuid4().hex[:6]}"))
    import_tables(spark, data_dir, wh)
    return wh


@pytest.fixture(scope="module")
def synced(spark, small_dir):
    wh = fresh(spark, small_dir)
    summary = Y.run_sync(spark, responses(spark, small_dir), wh, AS_OF, S.SyncType.FULL,
                         Y.STEPS_ALL).collect()
    return wh, summary


def test_full_sync_summary_counts_match_tables(synced):
    wh, summary = synced
    assert {r["table_name"] for r in summary} == set(TABLES)
    for r in summary:
        assert r["rows_after"] == wh.count(r["table_name"])
        assert 0 <= r["rows_touched"]


def test_replay_changes_nothing(spark, small_dir, synced):
    wh, _ = synced
    before = snapshot(wh)
    Y.run_sync(spark, responses(spark, small_dir), wh, AS_OF, S.SyncType.FULL, Y.STEPS_ALL)
    assert snapshot(wh) == before


def test_no_orphans_after_sync(synced):
    wh, _ = synced
    for spec in TABLES.values():
        for ref in spec.references:
            child = wh.read(spec.name)
            for c in ref.columns:
                child = child.filter(F.col(c).isNotNull())
            parent = wh.read(ref.parent).select(
                *[F.col(p).alias(c) for p, c in zip(ref.parent_columns, ref.columns)])
            orphans = child.join(parent, list(ref.columns), "left_anti").count()
            assert orphans == 0, (spec.name, ref)


def test_tables_never_shrink(spark, small_dir, synced):
    wh, summary = synced
    before = {t: wh.count(t) for t in TABLES}
    stored = fresh(spark, small_dir)
    for t in TABLES:
        assert before[t] >= stored.count(t)


def test_restart_after_failure_before_tokens_converges(spark, small_dir, synced, monkeypatch):
    clean, _ = synced
    wh = fresh(spark, small_dir)
    real_merge = Warehouse.merge

    def failing_merge(self, table, *args, **kwargs):
        if table == "etags":
            raise RuntimeError("simulated stop before the token write")
        return real_merge(self, table, *args, **kwargs)

    monkeypatch.setattr(Warehouse, "merge", failing_merge)
    with pytest.raises(RuntimeError):
        Y.run_sync(spark, responses(spark, small_dir), wh, AS_OF, S.SyncType.FULL,
                   Y.STEPS_ALL)
    monkeypatch.setattr(Warehouse, "merge", real_merge)
    Y.run_sync(spark, responses(spark, small_dir), wh, AS_OF, S.SyncType.FULL, Y.STEPS_ALL)
    assert snapshot(wh) == snapshot(clean)


def test_live_sync_is_idle_without_active_events(spark, small_dir):
    wh = fresh(spark, small_dir)
    before = snapshot(wh)
    # Long after every stored event ended: nothing is live.
    out = Y.run_sync(spark, responses(spark, small_dir), wh, "2030-01-01 00:00:00",
                     S.SyncType.LIVE, Y.STEPS_EVENTS)
    assert out.count() == 0
    assert snapshot(wh) == before
