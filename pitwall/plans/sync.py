"""Incremental sync jobs: landed responses in, keyed upserts of the stored tables out.

One step per endpoint kind, in load order (teams, events, rosters, matches, rankings,
alliances).  Each step is one set-oriented job over every event in scope, never a loop over
events:

1. keep the status-200 responses of the kind that fall in the scope (team pages before the
   first empty page; seasons; scoped events),
2. keep the changed ones (token differs from the latest one seen),
3. parse and normalize them, keeping slots, standings and picks of rostered teams only and
   roster pairs of known teams only,
4. check required columns, keys repeated within a response and references (against stored
   rows plus this batch); a response with such a violation, or with a body that does not
   parse, is rejected whole and quarantined with its violations,
5. merge the newest row per key of the accepted responses into each table, parents first,
6. record the tokens of the accepted responses last.

The tables and tokens of a step appear together, in one version of the warehouse.  Replaying the same responses changes nothing; a run stopped half-way converges when rerun.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators import changes as C
from pitwall.operators import normalize as N
from pitwall.operators import scope as S
from pitwall.operators.merge import newest_per_key
from pitwall.operators.quality import BLOCKING_RULES, VIOLATION_COLUMNS
from pitwall.operators.views import semi_event_roster, semi_known_teams, semi_scoped_events
from pitwall.plans.checks import (
    ROSTERED,
    Keeper,
    RejectedResponse,
    all_violations,
    repeating_responses,
)
from pitwall.plans.inputs import DEFAULT_AS_OF, responses
from pitwall.schemas import KIND_TABLES, TABLES
from pitwall.session import new_work_dir
from pitwall.sources.feed import parse_bodies, responses_of_kind
from pitwall.sources.tables import (
    Warehouse,
    import_tables,
    part_of,
    path_exists,
    remove_own_folder,
)

STEPS_ALL = ("teams", "events", "event_teams", "matches", "rankings", "alliances")
STEPS_EVENTS = ("event_teams", "matches", "rankings", "alliances")
BOOTSTRAP_TABLES = ("teams", "events", "matches", "rankings", "alliances")
_ID = ["endpoint", "fetched_at"]


def touched_parts(updates: dict[str, DataFrame], buckets: int) -> dict[str, list[str]]:
    """The parts of each table that its rows touch, gathered in one small job."""
    touched = None
    for table, rows in updates.items():
        own = rows.select(F.lit(table).alias("table"), part_of(TABLES[table], buckets).alias("part"))
        touched = own if touched is None else touched.unionByName(own)
    found: dict[str, list[str]] = {t: [] for t in updates}
    for row in touched.distinct().collect():
        found[row["table"]].append(row["part"])
    return found


@dataclass
class SyncRun:
    """One run of a sync job against a warehouse."""

    spark: SparkSession
    feed: DataFrame
    warehouse: Warehouse
    as_of: str
    sync_type: S.SyncType = S.SyncType.FULL
    mode: str = "quarantine"
    # Ignore responses fetched before the one whose token is stored (late landings).
    skip_stale: bool = False
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex[:12])
    touched: dict[str, int] = field(default_factory=dict)
    # Fetch time of the latest usable response per team page.
    newest_page: dict[str, dt.datetime] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.folder = f"{self.warehouse.root}/_runs/{self.run_id}"
        self.keep = Keeper(self.spark, self.folder)

    @property
    def as_of_col(self) -> Column:
        return S.as_of_column(self.as_of)

    # --- scope ------------------------------------------------------------------------------

    def _in_scope(self, kind: str, ok: DataFrame) -> DataFrame:
        if kind == "teams":
            # At most one row per page number.
            pages = C.latest_pages(team_pages(ok)).collect()
            cutoff = min((p.page for p in pages if not p.n_teams), default=C.MAX_TEAM_PAGES)
            self.newest_page = {p.endpoint: p.fetched_at for p in pages}
            return ok.filter(F.col("param").try_cast("int").between(0, cutoff - 1))
        if kind == "events":
            year = F.col("param").try_cast("int")
            return ok.filter(S.in_season_scope(year, self.as_of_col, self.sync_type))
        keys = S.scoped_event_keys(self.warehouse.read("events"), self.as_of_col, self.sync_type)
        return semi_scoped_events(ok, keys)

    # --- one step ---------------------------------------------------------------------------

    def step(self, kind: str) -> None:
        """Load one endpoint kind; its tables and tokens appear together."""
        with self.warehouse.one_commit():
            self._load(kind)

    def _load(self, kind: str) -> None:
        ok = responses_of_kind(self.feed.filter(F.col("status") == 200), kind)
        if self.skip_stale:
            ok = C.not_older_than_token(ok, self.warehouse.read("etags"))
        scoped = self._in_scope(kind, ok)
        changed = self.keep(
            C.changed_ids(C.response_ids(scoped), self.warehouse.read("etags")), f"{kind}-changed"
        )
        if changed.isEmpty():
            return
        parsed = parse_bodies(C.keep_responses(scoped, changed), kind)
        self._apply(kind, self.keep(parsed.drop("body", "status"), f"{kind}-documents"), changed)

    def _tagged(self, kind: str, usable: DataFrame) -> dict[str, DataFrame]:
        out = {}
        for table in KIND_TABLES[kind]:
            tagged = N.NORMALIZERS[table](usable)
            if table in ROSTERED:
                tagged = semi_event_roster(tagged, self.warehouse.read("event_teams"))
            if table == "event_teams":
                tagged = semi_known_teams(tagged, self.warehouse.read("teams"))
            out[table] = tagged
        return out

    def _apply(self, kind: str, batch: DataFrame, changed: DataFrame) -> None:
        usable = batch.filter("is_valid")
        tagged = {t: self.keep(rows, t) for t, rows in self._tagged(kind, usable).items()}
        suspects = self._tagged(kind, repeating_responses({kind: usable})[kind])
        invalid = batch.filter(~F.col("is_valid")).select(*_ID).distinct()
        violations, rejected = all_violations(
            tagged, suspects, invalid, self.warehouse.read, self.keep
        )
        if self.mode == "fail" and not rejected.isEmpty():
            first = rejected.orderBy(*_ID).first()
            raise RejectedResponse(f"response rejected: {first['endpoint']} {first['fetched_at']}")
        self._quarantine(kind, rejected, invalid, violations)
        self._write(tagged, rejected, changed)

    def _write(
        self, tagged: dict[str, DataFrame], rejected: DataFrame, changed: DataFrame
    ) -> None:
        """Merge the newest accepted row per key into each table, and the tokens last."""
        updates = {
            table: N.table_rows(
                newest_per_key(rows.join(rejected, _ID, "left_anti"), TABLES[table].key),
                table,
            )
            for table, rows in tagged.items()
        }
        parts = touched_parts(tagged, self.warehouse.buckets)
        for table, rows in updates.items():
            touched = self.warehouse.merge(
                table, rows, self.as_of_col, insert_only=(table == "event_teams"),
                parts=parts[table],
            )
            self.touched[table] = self.touched.get(table, 0) + touched
        processed = changed.join(rejected, _ID, "left_anti")
        touched = self.warehouse.merge("etags", C.token_checkpoint(processed), self.as_of_col)
        self.touched["etags"] = self.touched.get("etags", 0) + touched

    def _quarantine(
        self, kind: str, rejected: DataFrame, invalid: DataFrame, violations: DataFrame
    ) -> None:
        """Keep the rejected responses with the violations that reject them.

        A body that does not parse is one violation of rule `invalid_json`.  Of a team page,
        readable responses before the newest one are superseded and not reported.
        """
        blocking = violations.filter(F.col("rule").isin(*BLOCKING_RULES))
        unreadable = invalid.withColumn("rule", F.lit("invalid_json"))
        found = blocking.select(*_ID, "pos", "sub", *VIOLATION_COLUMNS).unionByName(
            unreadable, allowMissingColumns=True
        )
        if kind == "teams" and self.newest_page:
            newest = self.spark.createDataFrame(
                list(self.newest_page.items()), "endpoint string, newest timestamp"
            )
            found = found.join(F.broadcast(newest), "endpoint", "left").filter(
                (F.col("rule") == "invalid_json") | (F.col("fetched_at") == F.col("newest"))
            ).drop("newest")
        found.join(rejected, _ID, "left_semi").write.parquet(
            f"{self.warehouse.root}/_quarantine/{self.run_id}/{kind}"
        )

    # --- whole jobs -------------------------------------------------------------------------

    def load(self, steps: Sequence[str]) -> None:
        """Run the steps in order.

        After success, the run's intermediate results and the table parts it has replaced
        are deleted.
        """
        for kind in steps:
            self.step(kind)
        self.warehouse.remove_replaced()
        remove_own_folder(self.spark, self.folder)

    def run(self, steps: Sequence[str]) -> DataFrame:
        """Run the steps in order; one summary row per table written."""
        self.load(steps)
        written = {"etags"}.union(*(KIND_TABLES[kind] for kind in steps)) if steps else set()
        rows = [(t, self.warehouse.count(t), self.touched.get(t, 0)) for t in TABLES if t in written]
        return self.spark.createDataFrame(
            rows, "table_name STRING, rows_after BIGINT, rows_touched BIGINT"
        )


def team_pages(ok_teams: DataFrame) -> DataFrame:
    """One row per usable team-page response with its page and teams left after exclusion."""
    usable = parse_bodies(ok_teams, "teams").filter("is_valid")
    kept = N.normalize_teams(usable).groupBy(*_ID).agg(F.count_distinct("pos").alias("n"))
    return (
        usable.select(*_ID, F.col("param").try_cast("int").alias("page"))
        .dropDuplicates(_ID)
        .join(kept, _ID, "left")
        .select(*_ID, "page", F.coalesce("n", F.lit(0)).alias("n_teams"))
    )


def any_live_event(warehouse: Warehouse, as_of: Column) -> bool:
    events = warehouse.read("events")
    return not S.scoped_event_keys(events, as_of, S.SyncType.LIVE).isEmpty()


def run_sync(
    spark: SparkSession,
    feed: DataFrame,
    warehouse: Warehouse,
    as_of: str,
    sync_type: S.SyncType,
    steps: Sequence[str],
    mode: str = "quarantine",
    skip_stale: bool = False,
) -> DataFrame:
    """Run sync `steps` with one scope against a warehouse; returns the summary."""
    run = SyncRun(spark, feed, warehouse, as_of, sync_type, mode, skip_stale)
    if sync_type == S.SyncType.LIVE and not any_live_event(warehouse, run.as_of_col):
        return run.run([])
    return run.run(steps)


# --- jobs over a data folder ------------------------------------------------------------------

def tables_read(steps: Sequence[str]) -> list[str]:
    """Stored tables the steps read: their own, their parents, tokens, scope and rosters."""
    needed = {"etags"}
    for kind in steps:
        needed |= set(KIND_TABLES[kind])
        needed |= {ref.parent for t in KIND_TABLES[kind] for ref in TABLES[t].references}
        if kind not in ("teams", "events"):
            needed |= {"events", "event_teams", "teams"}
    return [t for t in TABLES if t in needed]


def _imported(spark: SparkSession, data_dir: str, steps: Sequence[str]) -> Warehouse:
    """A new warehouse with the stored tables of a data folder that the steps read."""
    warehouse = Warehouse(spark, new_work_dir(spark, "sync"))
    import_tables(spark, data_dir, warehouse, tables_read(steps))
    return warehouse


def _job(spark: SparkSession, data_dir: str, sync_type: S.SyncType, steps: Sequence[str],
         as_of: str | None) -> DataFrame:
    warehouse = _imported(spark, data_dir, steps)
    return run_sync(spark, responses(spark, data_dir), warehouse, as_of or DEFAULT_AS_OF,
                    sync_type, steps)


def full_sync(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Backfill: every step with FULL scope, each reading the previous step's output."""
    return _job(spark, data_dir, S.SyncType.FULL, STEPS_ALL, as_of)


# Stored tables in the order in which reports list them.
STORED = [t for t in TABLES if t != "etags"] + ["etags"]


def needs_full_sync(warehouse: Warehouse) -> bool:
    """Whether one of the tables that every job starts from is empty."""
    return any(warehouse.read(t).isEmpty() for t in BOOTSTRAP_TABLES)


def start(warehouse: Warehouse, feed: DataFrame, as_of: str) -> bool:
    """Start on a warehouse: fill it by a full sync if a table is empty; returns whether it did."""
    if not needs_full_sync(warehouse):
        return False
    run_sync(warehouse.spark, feed, warehouse, as_of, S.SyncType.FULL, STEPS_ALL)
    return True


def startup_sync(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Two starts: on an empty warehouse, then on what the first one left."""
    warehouse = Warehouse(spark, new_work_dir(spark, "startup"))
    rows = []
    for number in (1, 2):
        ran = start(warehouse, responses(spark, data_dir), as_of or DEFAULT_AS_OF)
        rows += [(number, TABLES[t].folder, ran, warehouse.count(t)) for t in STORED]
    return spark.createDataFrame(
        rows, "start int, table_name string, ran_full_sync boolean, rows_after bigint"
    )


def versioned_backfill(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """A backfill with one version per step; the row counts of every version, read afterwards."""
    warehouse = Warehouse(spark, new_work_dir(spark, "versioned"), keep_history=True)
    import_tables(spark, data_dir, warehouse)
    run_sync(spark, responses(spark, data_dir), warehouse, as_of or DEFAULT_AS_OF,
             S.SyncType.FULL, STEPS_ALL)
    steps = [None, *(f"sync_{kind}" for kind in STEPS_ALL)]
    counts: dict[tuple[str, ...], int] = {}
    rows = []
    for version, step in zip(warehouse.versions(), steps, strict=True):
        then = warehouse.at(version)
        for table in STORED:
            files = tuple(sorted(then.parts(table).values()))
            if files not in counts:
                counts[files] = then.count(table)
            rows.append((version, step, TABLES[table].folder, counts[files]))
    return spark.createDataFrame(
        rows, "version int, step string, table_name string, n_rows bigint"
    )


def quarantine_report(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Run a backfill and list the responses it rejected with the violations that did it."""
    warehouse = _imported(spark, data_dir, STEPS_ALL)
    run_sync(spark, responses(spark, data_dir), warehouse, as_of or DEFAULT_AS_OF,
             S.SyncType.FULL, STEPS_ALL)
    return quarantined(warehouse)


def quarantined(warehouse: Warehouse) -> DataFrame:
    """Rejected responses of all runs over a warehouse, read back from its quarantine.

    One row per response, however many runs rejected it.  In `violations`, `row_key` is the
    primary key of the row alone.
    """
    schema = ", ".join(["endpoint string", "fetched_at timestamp", "pos int", "sub int",
                        *(f"{c} string" for c in VIOLATION_COLUMNS)])
    folder = f"{warehouse.root}/_quarantine"
    rows = warehouse.spark.createDataFrame([], schema)
    if path_exists(warehouse.spark, folder):
        rows = warehouse.spark.read.schema(schema).parquet(f"{folder}/*/*")
    request = F.length(F.concat_ws("|", "endpoint", F.col("fetched_at").cast("string"))) + 2
    own_key = F.substring("row_key", request, F.length("row_key"))
    violation = F.struct("table_name", own_key.alias("row_key"), "rule", "column_name", "value")
    return rows.distinct().groupBy(*_ID).agg(
        F.count(F.lit(1)).alias("n_violations"),
        F.sort_array(F.collect_set("rule")).alias("rules"),
        F.collect_list(violation).alias("violations"),
    )


def year_sync(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """This season's refresh: every step with YEAR scope, teams included."""
    return _job(spark, data_dir, S.SyncType.YEAR, STEPS_ALL, as_of)


def live_sync(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Refresh of active events (rosters, matches, rankings, alliances); idle when none."""
    return _job(spark, data_dir, S.SyncType.LIVE, STEPS_EVENTS, as_of)


def sync_teams(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Refresh stored teams from the team pages before the first empty page."""
    return _job(spark, data_dir, S.SyncType.FULL, ("teams",), as_of)


def sync_events(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Refresh districts, then events, from the season lists in scope."""
    return _job(spark, data_dir, S.SyncType.FULL, ("events",), as_of)


def sync_event_teams(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Add roster pairs of scoped events for known teams; stored pairs untouched."""
    return _job(spark, data_dir, S.SyncType.FULL, ("event_teams",), as_of)


def sync_matches(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Refresh matches, sides and (rostered) team slots of scoped events."""
    return _job(spark, data_dir, S.SyncType.FULL, ("matches",), as_of)


def sync_rankings(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Refresh ranking labels, then (rostered) standings of scoped events."""
    return _job(spark, data_dir, S.SyncType.FULL, ("rankings",), as_of)


def sync_alliances(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Refresh playoff alliances, then (rostered) picks of scoped events."""
    return _job(spark, data_dir, S.SyncType.FULL, ("alliances",), as_of)
