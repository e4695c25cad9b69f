"""Stored entity tables as Parquet folders, and keyed writes into them.

Event-scoped tables are kept in parts: one per season and bucket of event keys, so a refresh
of a few events reads and rewrites only their parts.  Other tables are one part.

Each write goes to a folder of its own.  A small numbered file, the version, then names the
folder of every part of every table; readers take the version with the highest number.  All
writes inside `one_commit` appear together with one such file.  A write that stops early leaves
none, so all tables stay as they were, and untouched parts keep their files.  Two writers that
start from the same version cannot both finish: the second one fails.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.columns import season_of
from pitwall.operators.merge import insert_if_absent, upsert
from pitwall.schemas import TABLES, TableSpec

PART = "part"
# Parts per season.  A part should hold about one file's worth of rows: raise it with the data.
BUCKETS = 4


def read_parquet(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read Parquet under an explicit schema; a path that does not exist reads as empty."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder, ascending; none if it does not exist."""
    fs, p = _hadoop_fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run; never called on inputs."""
    fs, p = _hadoop_fs(spark, path)
    fs.delete(p, True)


def part_of(spec: TableSpec, buckets: int = BUCKETS) -> Column:
    """The part a row belongs to.  A key that names no season goes to season 0."""
    if not spec.season_from:
        return F.lit("all")
    event = F.substring_index(spec.season_from, "_", 1)
    season = F.coalesce(season_of(spec.season_from), F.lit(0))
    return F.concat_ws("-", season, F.pmod(F.xxhash64(event), F.lit(buckets)))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file; it is an error if it exists."""
    fs, p = _hadoop_fs(spark, path)
    stream = fs.create(p, False)
    stream.write(text.encode())
    stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _hadoop_fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


# What a version names: the folder of each part by table, and notes of the jobs that write.
State = dict[str, dict]


class Warehouse:
    """The stored tables under one root folder.

    With `keep_history`, every version stays readable: see `versions` and `at`.
    """

    def __init__(
        self, spark: SparkSession, root: str, buckets: int = BUCKETS, keep_history: bool = False
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        self.keep_history = keep_history
        self._made: set[str] = set()
        self._marked: set[str] = set()
        # The state that an open commit works on, or that this object is fixed to.
        self._open: State | None = None

    # --- versions ---------------------------------------------------------------------------

    def versions(self) -> list[int]:
        """Numbers of all versions, ascending from 0."""
        return [int(n) for n in names_in(self.spark, f"{self.root}/_versions") if n.isdigit()]

    def _newest(self) -> tuple[int, State]:
        """Number (-1: none yet) and state of the newest version."""
        versions = self.versions()
        return (versions[-1], self._load(versions[-1])) if versions else (-1, {"tables": {}, "notes": {}})

    def _load(self, version: int) -> State:
        return json.loads(read_text(self.spark, f"{self.root}/_versions/{version:012d}"))

    def _publish(self, version: int, state: State) -> None:
        """Make `state` the version after `version`, in one rename."""
        written = f"{self.root}/_versions/_{uuid.uuid4().hex}"
        write_text(self.spark, written, json.dumps(state))
        fs, source = _hadoop_fs(self.spark, written)
        _, target = _hadoop_fs(self.spark, f"{self.root}/_versions/{version + 1:012d}")
        if fs.exists(target) or not fs.rename(source, target):
            raise RuntimeError("the tables were written by someone else at the same time")

    def at(self, version: int) -> Warehouse:
        """The tables as of a version, for reading."""
        fixed = Warehouse(self.spark, self.root, self.buckets)
        fixed._open = self._load(version)
        return fixed

    @contextmanager
    def one_commit(self) -> Iterator[None]:
        """Writes inside appear together as one version, or not at all.

        Reads of this object see them at once.  Inside another `one_commit`, that one counts.
        """
        if self._open is not None:
            yield
            return
        version, self._open = self._newest()
        try:
            yield
            self._publish(version, self._open)
        finally:
            self._open = None

    @property
    def state(self) -> State:
        return self._newest()[1] if self._open is None else self._open

    def note(self, name: str, value: object) -> None:
        """Keep a small value with the tables; call it inside `one_commit`."""
        self._open["notes"][name] = value

    def mark(self) -> str:
        """Remember the tables as they are now; returns a name for `go_back` and `is_at`."""
        name = uuid.uuid4().hex
        tables = self.state["tables"]
        write_text(self.spark, f"{self.root}/_marks/{name}", json.dumps(tables))
        self._marked |= {f for parts in tables.values() for f in map(_written_folder, parts.values())}
        return name

    def go_back(self, mark: str) -> None:
        """Make the tables what they were at a mark; call it inside `one_commit`."""
        self._open["tables"] = self._marked_tables(mark)

    def is_at(self, mark: str) -> bool:
        """Whether no table has been written since a mark."""
        return self.state["tables"] == self._marked_tables(mark)

    def _marked_tables(self, mark: str) -> dict:
        return json.loads(read_text(self.spark, f"{self.root}/_marks/{mark}"))

    # --- tables -----------------------------------------------------------------------------

    def path(self, table: str) -> str:
        return f"{self.root}/{TABLES[table].folder}"

    def parts(self, table: str) -> dict[str, str]:
        """The folder of each part of a table."""
        return self.state["tables"].get(table, {})

    def _set_parts(self, table: str, parts: dict[str, str]) -> None:
        with self.one_commit():
            self._open["tables"][table] = parts

    def read(self, table: str, parts: Iterable[str] | None = None) -> DataFrame:
        """Stored rows of a table (columns plus audit stamps), or of some of its parts only.

        An absent table reads as empty.
        """
        schema = TABLES[table].stored_schema
        chosen = [f for part, f in self.parts(table).items() if parts is None or part in parts]
        if not chosen:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*chosen)

    def count(self, table: str) -> int:
        return self.read(table).count()

    def _write(self, table: str, df: DataFrame) -> tuple[str, dict[str, str]]:
        """Write rows to a new folder; that folder, and the one of each part."""
        folder = f"{self.path(table)}/{uuid.uuid4().hex}"
        part = part_of(TABLES[table], self.buckets)
        df = df.withColumn(PART, part).hint("rebalance", F.col(PART))
        df.write.partitionBy(PART).parquet(folder)
        self._made.add(folder)
        found = [n for n in names_in(self.spark, folder) if n.startswith(f"{PART}=")]
        return folder, {n.partition("=")[2]: f"{folder}/{n}" for n in found}

    def replace(self, table: str, df: DataFrame) -> None:
        """Make `df` all rows of a table."""
        columns = TABLES[table].stored_schema.fieldNames()
        self._set_parts(table, self._write(table, df.select(*[F.col(c) for c in columns]))[1])

    def merge(
        self,
        table: str,
        updates: DataFrame,
        as_of: Column | None,
        insert_only: bool = False,
        parts: Sequence[str] | None = None,
    ) -> int:
        """Upsert (or insert-if-absent) `updates` into `table`; return the keys written.

        Written rows are stamped `as_of`; if it is None, `updates` brings `created_at` (for new
        keys) and `updated_at`.  Only the parts that `updates` touch are read and written (`parts` may name them when
        the caller already knows them).  If no key is inserted or overwritten, the table keeps
        its parts.
        """
        spec = TABLES[table]
        key = list(spec.key)
        columns = spec.columns if as_of is not None else spec.stored_schema.fieldNames()
        updates = updates.select(*[c for c in columns if c in updates.columns])
        if parts is None:
            touched = updates.select(part_of(spec, self.buckets).alias(PART)).distinct()
            parts = [row[0] for row in touched.collect()]
        if not parts:
            return 0
        with self.one_commit():
            target = self.read(table, parts)
            if insert_only:
                merged = insert_if_absent(target, updates, key, as_of)
            else:
                merged = upsert(target, updates, key, as_of)
            # Written rows carry whether the merge touched them, which readers of the table skip.
            folder, new = self._write(
                table, merged.select(*spec.stored_schema.fieldNames(), "_touched")
            )
            if not new:
                return 0
            written = self.spark.read.schema("_touched BOOLEAN").parquet(folder)
            touched_keys = written.filter("_touched").count()
            if touched_keys:
                self._set_parts(table, self.parts(table) | new)
            return touched_keys

    def remove_replaced(self) -> None:
        """Delete folders that this object has written and no version or mark needs.

        Call it at the end of a run: rows read before a write come from the older folders.
        Nothing is deleted while a commit is open.
        """
        if self._open is not None or self.keep_history:
            return
        tables = self.state["tables"]
        used = {_written_folder(f) for parts in tables.values() for f in parts.values()}
        for folder in self._made - used - self._marked:
            remove_own_folder(self.spark, folder)
        self._made &= used | self._marked


def _written_folder(part_folder: str) -> str:
    return part_folder.rpartition("/")[0]


def import_tables(
    spark: SparkSession, source_dir: str, warehouse: Warehouse, tables: Sequence[str] | None = None
) -> None:
    """Load stored tables kept as `<source_dir>/<folder>.parquet` into the warehouse layout.

    A table with no file starts empty.
    """
    with warehouse.one_commit():
        for name in tables or TABLES:
            spec = TABLES[name]
            df = read_parquet(spark, f"{source_dir.rstrip('/')}/{spec.folder}.parquet",
                              spec.stored_schema)
            warehouse.replace(name, df)
