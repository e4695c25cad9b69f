"""Keyed merges: newest row per key, upsert, insert-if-absent and audit stamps.

These are pure DataFrame-to-DataFrame operators; writing the result is the job of
`pitwall.sources.tables`.

* `newest_per_key` replays a serial loop of overwrites in one aggregation: for each primary
  key it keeps the row of the newest response listing it (later element on a tie inside one
  body).  It is a `groupBy` with `max_by`, so each task pre-aggregates its own rows before the
  shuffle and a key fetched thousands of times costs one row per task, not one hot task.
* `upsert` inserts new keys and overwrites every supplied column of existing keys, nulls
  included; it never deletes.
* `insert_if_absent` adds keys that are not stored and leaves stored rows untouched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Order of versions of a row: newest response first, then the later element of one body.
VERSION_ORDER = ("fetched_at", "endpoint", "pos", "sub")


def newest_per_key(
    tagged: DataFrame, key: Sequence[str], order: Sequence[str] = VERSION_ORDER
) -> DataFrame:
    """Keep, for each key, the row with the greatest `order` (default: newest response)."""
    key = list(key)
    rest = [c for c in tagged.columns if c not in key]
    latest = F.max_by(F.struct(*rest), F.struct(*order)).alias("_row")
    return tagged.groupBy(*key).agg(latest).select(*key, "_row.*").select(*tagged.columns)


def _flag(name: str) -> Column:
    return F.lit(True).alias(name)


def upsert(
    target: DataFrame,
    updates: DataFrame,
    key: Sequence[str],
    as_of: Column | None,
    audit: bool = True,
) -> DataFrame:
    """Merge `updates` (one row per key) into `target`.

    New keys are inserted; for existing keys every column supplied by `updates` takes the
    update's value, null included; target columns not supplied keep their value; nothing is
    deleted.  With `audit`, `created_at` keeps the stored value or becomes `as_of` for a new
    key, and `updated_at` becomes `as_of` for every key in `updates`.  If `as_of` is None,
    `updates` brings both stamps.

    Adds the boolean `_touched` (key was in `updates`) for callers that count writes.
    """
    key = list(key)
    supplied = [c for c in updates.columns if c not in key]
    t = target.select(*target.columns, _flag("_in_t"))
    u = updates.select(
        *key, *[F.col(c).alias(f"_u_{c}") for c in supplied], _flag("_in_u")
    )
    j = t.join(u, on=key, how="full_outer")
    in_u = F.coalesce(F.col("_in_u"), F.lit(False))
    in_t = F.coalesce(F.col("_in_t"), F.lit(False))
    out = []
    for c in target.columns:
        if c in key:
            out.append(F.col(c))
        elif as_of is None and c == "created_at":
            out.append(F.when(in_t, F.col(c)).otherwise(F.col(f"_u_{c}")).alias(c))
        elif c in supplied:
            out.append(F.when(in_u, F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c))
        elif audit and c == "created_at":
            out.append(F.when(in_t, F.col(c)).otherwise(as_of).alias(c))
        elif audit and c == "updated_at":
            out.append(F.when(in_u, as_of).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out, in_u.alias("_touched"))


def insert_if_absent(
    target: DataFrame, updates: DataFrame, key: Sequence[str], as_of: Column | None
) -> DataFrame:
    """Add update keys that are not stored yet, once each; stored rows stay as they are.

    New rows get `as_of` for both audit stamps, or those of `updates` if it is None.  Adds
    `_touched` (true for inserted rows).
    """
    key = list(key)
    stamps = ["created_at", "updated_at"]
    brought = [*key, *stamps] if as_of is None else key
    new = (
        updates.select(*brought)
        .dropDuplicates(key)
        .join(target.select(*key), on=key, how="left_anti")
    )
    new_rows = new.select(
        *[
            (F.col(c) if c in brought else (as_of if c in stamps else F.lit(None)))
            .cast(target.schema[c].dataType).alias(c)
            for c in target.columns
        ],
        F.lit(True).alias("_touched"),
    )
    return target.withColumn("_touched", F.lit(False)).unionByName(new_rows)


def audit_stamps(target: DataFrame, updates: DataFrame, key: Sequence[str], as_of: Column):
    """Creation and update stamps per key after merging `updates` into `target`."""
    merged = upsert(target, updates, key, as_of)
    return merged.select(*key, "created_at", "updated_at")
