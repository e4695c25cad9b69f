"""Compare a Spark DataFrame with rows computed by DuckDB, as multisets of normalized rows."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter
from pathlib import Path

import duckdb

# Stored tables and the feed, registered as DuckDB views under these names.
TABLE_FILES = [
    "responses", "etags", "teams", "districts", "season_events", "event_teams", "matches",
    "match_alliances", "match_alliance_teams", "rankings", "alliances", "alliance_teams",
]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_FILES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _json_norm(v):
    if v is None:
        return None
    try:
        return json.dumps(json.loads(v), sort_keys=True)
    except (TypeError, ValueError):
        return v


def compare(df, data_dir: str, sql: str, json_columns: tuple[str, ...] = ()) -> tuple[int, int]:
    """Assert that `df` and the SQL give the same rows; returns (spark rows, sql rows)."""
    cols, expected = duckdb_rows(data_dir, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    idx = [cols.index(c) for c in json_columns]

    def norm_row(r):
        r = list(r)
        for i in idx:
            r[i] = _json_norm(r[i])
        return tuple(_norm(x) for x in r)

    a = Counter(norm_row(r) for r in got)
    b = Counter(norm_row(r) for r in expected)
    only_spark = list((a - b).elements())[:5]
    only_sql = list((b - a).elements())[:5]
    assert a == b, f"only in Spark: {only_spark}\nonly in SQL: {only_sql}"
    return len(got), len(expected)
