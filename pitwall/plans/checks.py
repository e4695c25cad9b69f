"""Quality reports over the normalized rows of every usable response, and the response gate.

Each endpoint kind is read and parsed once.  The parsed documents are written to the shared
work folder, and every check reads the columns it needs from there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators import changes as C
from pitwall.operators import normalize as N
from pitwall.operators import quality as Q
from pitwall.operators.views import semi_event_roster
from pitwall.plans.inputs import responses, stored
from pitwall.schemas import KIND_TABLES, TABLES
from pitwall.session import new_work_dir
from pitwall.sources.feed import parsed_responses

# Child tables whose rows are kept only for rostered teams before they are checked.
ROSTERED = ("match_alliance_teams", "rankings", "alliance_teams")
ALL_RULES = ("required", "primary_key", "foreign_key", "pattern", "range")
_ID = ["endpoint", "fetched_at"]


class RejectedResponse(RuntimeError):
    """Raised in `fail` mode when a response does not pass the checks."""


class Keeper:
    """Writes intermediate results under one folder and reads them back.

    This cuts the lineage: later plans start from a file scan, and a lost executor does not
    recompute what came before.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._n = 0

    def __call__(self, df: DataFrame, name: str) -> DataFrame:
        self._n += 1
        path = f"{self.folder}/{self._n:03d}-{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def parse_feed(
    resp: DataFrame, keep: Keeper, kinds: Iterable[str] = tuple(KIND_TABLES)
) -> dict[str, DataFrame]:
    """Parsed status-200 responses of each kind, valid or not, without their texts."""
    return {
        kind: keep(parsed_responses(resp, kind).drop("body", "status"), f"{kind}-documents")
        for kind in kinds
    }


def tagged_tables(
    parsed: dict[str, DataFrame], roster: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Tagged normalized rows of every usable response, per table (load order).

    With `roster`, slots, standings and picks keep only rostered teams.
    """
    out = {}
    for kind, rows in parsed.items():
        for t in KIND_TABLES[kind]:
            tagged = N.NORMALIZERS[t](rows.filter("is_valid"))
            if roster is not None and t in ROSTERED:
                tagged = semi_event_roster(tagged, roster)
            out[t] = tagged
    return {t: out[t] for t in TABLES if t in out}


def repeating_responses(parsed: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The parsed responses of each kind that may list a primary key twice."""
    return {kind: rows.filter(Q.may_repeat_keys(kind)) for kind, rows in parsed.items()}


def _tagged(
    spark: SparkSession, data_dir: str, keep: Keeper
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Tagged rows of the feed per table, and those of the responses that may repeat a key."""
    parsed = parse_feed(responses(spark, data_dir), keep)
    roster = stored(spark, data_dir, "event_teams")
    return tagged_tables(parsed, roster), tagged_tables(repeating_responses(parsed), roster)


def _keeper(spark: SparkSession) -> Keeper:
    return Keeper(spark, new_work_dir(spark, "checks"))


def all_violations(
    tagged: dict[str, DataFrame],
    suspects: dict[str, DataFrame],
    invalid: DataFrame,
    stored_rows: Callable[[str], DataFrame],
    keep: Keeper,
) -> tuple[DataFrame, DataFrame]:
    """Violations of every rule, and the responses (endpoint, fetched_at) they reject.

    In `tagged`, slots, standings and picks hold only rostered teams.  `suspects` are the rows of
    responses that may list a primary key twice, `invalid` the responses that are rejected because
    their body does not parse.
    """
    own = keep(Q.own_violations(tagged, ALL_RULES, suspects), "violations")
    blocked = own.filter(F.col("rule").isin(*Q.BLOCKING_RULES)).select(*_ID)
    rejected = keep(invalid.select(*_ID).unionByName(blocked).distinct(), "rejected")
    dangling, rejected = Q.check_foreign_keys(tagged, stored_rows, rejected, keep, ROSTERED)
    return own.unionByName(Q.once(dangling)), rejected


def _own(spark: SparkSession, data_dir: str, rule: str) -> DataFrame:
    tagged, suspects = _tagged(spark, data_dir, _keeper(spark))
    return Q.own_violations(tagged, (rule,), suspects).select(*Q.VIOLATION_COLUMNS)


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls in required columns of the normalized rows."""
    return _own(spark, data_dir, "required")


def check_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key-format and enumeration pattern violations; nulls pass."""
    return _own(spark, data_dir, "pattern")


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric bound violations, label precisions included; nulls pass."""
    return _own(spark, data_dir, "range")


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary keys repeated within one response."""
    return _own(spark, data_dir, "primary_key")


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """References with no parent among stored rows and rows of accepted responses."""
    keep = _keeper(spark)
    tagged, suspects = _tagged(spark, data_dir, keep)
    rejected = Q.own_violations(tagged, ("required", "primary_key"), suspects).select(*_ID).distinct()
    found, _ = Q.check_foreign_keys(
        tagged, lambda t: stored(spark, data_dir, t), keep(rejected, "rejected"), keep, ROSTERED
    )
    return Q.once(found).select(*Q.VIOLATION_COLUMNS)


def validate_batch(spark: SparkSession, data_dir: str, mode: str = "quarantine") -> DataFrame:
    """Accept or reject every usable or unparseable status-200 response.

    The violations and the rejected responses are written to the `violations` and `quarantine`
    folders of a new work folder.  With mode `fail`, a rejection raises an error instead.
    """
    work = new_work_dir(spark, "validate")
    return validate(
        spark, responses(spark, data_dir), lambda t: stored(spark, data_dir, t), work, mode
    )


def judge(
    resp: DataFrame, stored_rows: Callable[[str], DataFrame], keep: Keeper
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Every status-200 response, those that are rejected, and all violations."""
    return judge_parsed(parse_feed(resp, keep), stored_rows, keep)


def judge_parsed(
    parsed: dict[str, DataFrame], stored_rows: Callable[[str], DataFrame], keep: Keeper
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The same for a feed that `parse_feed` has parsed."""
    roster = stored_rows("event_teams")
    tagged = tagged_tables(parsed, roster)
    suspects = tagged_tables(repeating_responses(parsed), roster)
    ids = None
    for rows in parsed.values():
        part = rows.select(*_ID, "landed_at", "etag", "is_valid")
        ids = part if ids is None else ids.unionByName(part)
    ids = keep(ids.distinct(), "responses")
    violations, rejected = all_violations(
        tagged, suspects, ids.filter(~F.col("is_valid")), stored_rows, keep
    )
    return ids, rejected, violations


def validate(
    spark: SparkSession,
    resp: DataFrame,
    stored_rows: Callable[[str], DataFrame],
    folder: str,
    mode: str = "quarantine",
) -> DataFrame:
    """The gate over any feed: one row per response, with both tables written to `folder`."""
    ids, rejected, violations = judge(resp, stored_rows, Keeper(spark, f"{folder}/steps"))
    if mode == "fail":
        first = rejected.orderBy(*_ID).first()
        if first:
            raise RejectedResponse(f"response rejected: {first['endpoint']} {first['fetched_at']}")
    violations.select(*_ID, *Q.VIOLATION_COLUMNS).write.parquet(f"{folder}/violations")
    rejected.write.parquet(f"{folder}/quarantine")
    written = spark.read.parquet(f"{folder}/violations")
    return Q.gate_responses(ids, spark.read.parquet(f"{folder}/quarantine"), written)


def stale_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses that landed after a newer one of their endpoint had been applied."""
    ids, rejected, _ = judge(
        responses(spark, data_dir), lambda t: stored(spark, data_dir, t), _keeper(spark)
    )
    marked = rejected.select(*_ID, F.lit(False).alias("accepted"))
    usable = ids.filter("is_valid").join(marked, _ID, "left")
    return C.stale_responses(usable.fillna(True, ["accepted"]))
