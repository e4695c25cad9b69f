"""Data-quality and referential checks over tagged normalized rows, and the response gate.

Every check returns violations with the columns
`table_name, row_key, rule, column_name, value` plus the blamed response
(`endpoint`, `fetched_at`) and the row's position (`pos`, `sub`).  `row_key` is the
response's endpoint and fetch time followed by the row's primary key values, joined by `|`.

Rules: `required` (NOT NULL), `primary_key` (a key listed twice in one response),
`foreign_key` (a reference with no parent), which block a response; `pattern` and `range`,
which only report.

Repeated copies of one response yield identical tagged rows; every check is insensitive to
them (violations are de-duplicated, key repeats count distinct positions).
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.schemas import TABLES, Reference

BLOCKING_RULES = ("required", "primary_key", "foreign_key")
VIOLATION_COLUMNS = ["table_name", "row_key", "rule", "column_name", "value"]
_ID = ["endpoint", "fetched_at"]
_BLAME = [*_ID, "pos", "sub"]


def row_key(table: str) -> Column:
    """Endpoint, fetch time and primary key values of a tagged row, joined by `|`."""
    parts = [F.col("endpoint"), F.col("fetched_at").cast("string")]
    parts += [F.coalesce(F.col(k).cast("string"), F.lit("")) for k in TABLES[table].key]
    return F.concat_ws("|", *parts)


def _as_text(c: Column) -> Column:
    return c.cast("string")


def _explode_rules(tagged: DataFrame, table: str, rules: list[Column]) -> DataFrame:
    """Evaluate per-row rule structs (null when the rule holds) and explode the violations.

    The rows are filtered first.  Spark moves that filter below the join that keeps only rostered
    teams, so that rows without a violation are never moved between tasks.
    """
    if not rules:
        return _empty_like(tagged)
    found = F.filter(F.array(*rules), lambda v: v.isNotNull())
    return tagged.filter(reduce(or_, [rule.isNotNull() for rule in rules])).select(
        *_BLAME,
        F.lit(table).alias("table_name"),
        row_key(table).alias("row_key"),
        F.explode(found).alias("v"),
    ).select(*_BLAME, "table_name", "row_key", "v.rule", "v.column_name", "v.value")


def _rule(cond: Column, rule: str, column: str, value: Column) -> Column:
    return F.when(
        cond,
        F.struct(
            F.lit(rule).alias("rule"),
            F.lit(column).alias("column_name"),
            _as_text(value).alias("value"),
        ),
    )


def _empty_like(tagged: DataFrame) -> DataFrame:
    return tagged.select(
        *_BLAME,
        F.lit(None).cast("string").alias("table_name"),
        F.lit(None).cast("string").alias("row_key"),
        F.lit(None).cast("string").alias("rule"),
        F.lit(None).cast("string").alias("column_name"),
        F.lit(None).cast("string").alias("value"),
    ).limit(0)


def required_rules(table: str) -> list[Column]:
    """Nulls in the table's required columns."""
    return [
        _rule(F.col(c).isNull(), "required", c, F.lit(None)) for c in TABLES[table].required
    ]


def pattern_rules(table: str) -> list[Column]:
    """Values that do not match their declared pattern; nulls pass."""
    return [
        _rule(F.col(c).isNotNull() & ~F.col(c).rlike(p), "pattern", c, F.col(c))
        for c, p in TABLES[table].patterns.items()
    ]


def range_rules(table: str) -> list[Column]:
    """Values outside their declared bounds (inclusive); nulls pass."""
    spec = TABLES[table]
    rules = []
    for c, (lo, hi) in spec.ranges.items():
        v = F.col(f"`{c}`")
        bad = F.lit(False)
        if lo is not None:
            bad = bad | (v < lo)
        if hi is not None:
            bad = bad | (v > hi)
        rules.append(_rule(v.isNotNull() & bad, "range", c, v))
    return rules


ROW_RULES = {"required": required_rules, "pattern": pattern_rules, "range": range_rules}


def check_rows(tagged: DataFrame, table: str, rules: tuple[str, ...]) -> DataFrame:
    """Violations of the chosen row rules, all in one pass over the rows.

    The ranking label lists must hold non-negative precisions: one range violation for each
    bad label, with the label's position as `sub`.
    """
    chosen = [r for name in rules if name in ROW_RULES for r in ROW_RULES[name](table)]
    out = _explode_rules(tagged, table, chosen)
    if table == "ranking_event_infos" and "range" in rules:
        for c in ("extra_stats_info", "sort_order_info"):
            labels = tagged.select(
                *_BLAME,
                F.lit(table).alias("table_name"),
                row_key(table).alias("row_key"),
                F.posexplode(c).alias("label_at", "lab"),
            ).filter("lab.precision < 0").select(
                *_BLAME[:-1], F.col("label_at").alias("sub"), "table_name", "row_key",
                F.lit("range").alias("rule"),
                F.lit(f"{c}.precision").alias("column_name"),
                F.col("lab.precision").cast("string").alias("value"),
            )
            out = out.unionByName(labels)
    return out


def may_repeat_keys(kind: str) -> Column:
    """Whether a parsed document (`doc`) of a kind may list a primary key twice.

    True for every document that does, and for few others.  It is decided inside the document,
    so that only the rows of these few have to be made, brought together and counted.
    """

    def repeated(values: Column) -> Column:
        return F.size(F.array_distinct(values)) < F.size(values)

    def names(alliance: Column, position: Column) -> Column:
        return F.coalesce(alliance["name"], F.concat(F.lit("Alliance "), position + 1))

    if kind == "teams":
        found = repeated(F.transform("doc", lambda t: t["key"]))
    elif kind == "matches":
        found = repeated(F.transform("doc", lambda m: m["key"])) | F.exists(
            "doc",
            lambda m: repeated(m["alliances"]["red"]["team_keys"])
            | repeated(m["alliances"]["blue"]["team_keys"]),
        )
    elif kind == "rankings":
        found = repeated(F.transform("doc.rankings", lambda r: r["team_key"]))
    elif kind == "alliances":
        found = repeated(F.transform("doc", names)) | F.exists("doc", lambda a: repeated(a["picks"]))
    elif kind == "events":
        # Events share districts; only two spellings of one district repeat its key.
        districts = F.array_distinct(F.transform("doc", lambda e: e["district"]))
        found = repeated(F.transform("doc", lambda e: e["key"])) | repeated(
            F.transform(F.array_compact(districts), lambda d: d["key"])
        )
    else:
        found = repeated(F.col("doc"))
    return F.coalesce(found, F.col("doc").isNotNull())


def check_primary_keys(tagged: DataFrame, table: str) -> DataFrame:
    """Primary keys listed more than once within one response."""
    spec = TABLES[table]
    key = list(spec.key)
    complete = tagged
    for k in key:
        complete = complete.filter(F.col(k).isNotNull())
    counts = complete.groupBy("endpoint", "fetched_at", *key).agg(
        F.count_distinct("pos", "sub").alias("n"), F.min("pos").alias("pos"),
        F.min("sub").alias("sub"),
    )
    return counts.filter(F.col("n") > 1).select(
        *_BLAME,
        F.lit(table).alias("table_name"),
        row_key(table).alias("row_key"),
        F.lit("primary_key").alias("rule"),
        F.lit(",".join(key)).alias("column_name"),
        F.col("n").cast("string").alias("value"),
    )


def _with_reference(tagged: DataFrame, ref: Reference) -> DataFrame:
    """Rows whose reference `ref` is not null, with its values as the array `ref`."""
    for c in ref.columns:
        tagged = tagged.filter(F.col(c).isNotNull())
    return tagged.withColumn("ref", F.array(*[F.col(c).cast("string") for c in ref.columns]))


def missing_references(
    tagged: DataFrame, table: str, ref: Reference, parents: DataFrame
) -> DataFrame:
    """The distinct values of reference `ref` in `tagged` that name no row of `parents`.

    Columns: table_name, column_name and the values `ref`.  Nulls pass.  Each task removes
    repeated values before they are brought together.
    """
    known = parents.select(F.array(*[F.col(p).cast("string") for p in ref.parent_columns]).alias("ref"))
    wanted = _with_reference(tagged, ref).select("ref").distinct()
    return wanted.join(known, "ref", "left_anti").select(
        F.lit(table).alias("table_name"), F.lit(",".join(ref.columns)).alias("column_name"), "ref"
    )


def dangling_rows(tagged: DataFrame, table: str, ref: Reference, missing: DataFrame) -> DataFrame:
    """The rows of `tagged` that hold a value of `missing` (see `missing_references`)."""
    column = ",".join(ref.columns)
    own = missing.filter((F.col("table_name") == table) & (F.col("column_name") == column))
    return _with_reference(tagged, ref).join(own.select("ref"), "ref", "left_semi").select(
        *_BLAME,
        F.lit(table).alias("table_name"),
        row_key(table).alias("row_key"),
        F.lit("foreign_key").alias("rule"),
        F.lit(column).alias("column_name"),
        F.concat_ws("|", "ref").alias("value"),
        F.lit(ref.parent).alias("parent"),
    )


def _key_text(columns: Sequence[str]) -> Column:
    return F.concat_ws("|", *[F.col(c).cast("string") for c in columns])


def check_foreign_keys(
    tagged_by_table: Mapping[str, DataFrame],
    stored_rows: Callable[[str], DataFrame],
    rejected: DataFrame,
    keep: Callable[[DataFrame, str], DataFrame],
    rostered: Collection[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """References without a parent, and the responses rejected in the end.

    A parent is a stored row, a row of the same response, or a row of a response that is not
    rejected.  `rejected` (endpoint, fetched_at) are the responses that other rules reject.
    Rejecting a response can leave others without parents, so this repeats until none is
    added.  The repeated part sees only the references that no stored row answers.

    `rostered` names the tables whose rows were kept only if their team is on the stored roster.
    That filter has already found the stored parent of their references to the roster.

    `keep(rows, name)` writes an intermediate result and reads it back.
    """
    # A row of the same response always counts as a parent, so a reference whose parent comes from
    # the same element is never open, and its many rows need not be compared.
    checked = [
        (table, tagged, ref)
        for table, tagged in tagged_by_table.items()
        for ref in TABLES[table].references
        if not (ref.same_element and ref.parent in tagged_by_table)
        and not (table in rostered and ref.parent == "event_teams")
    ]
    if not checked:
        return _empty_like(next(iter(tagged_by_table.values()))), rejected
    # Written first: the rows are moved between tasks only if the missing values are many.
    missing = keep(
        reduce(DataFrame.unionByName, [
            missing_references(tagged, table, ref, stored_rows(ref.parent))
            for table, tagged, ref in checked
        ]),
        "missing-references",
    )
    open_ = keep(
        reduce(DataFrame.unionByName, [
            dangling_rows(tagged, table, ref, missing) for table, tagged, ref in checked
        ]),
        "open-references",
    )
    if open_.isEmpty():
        return open_.drop("parent"), rejected
    wanted = open_.select("parent", "value").distinct()
    offered = None
    for ref in {ref.parent: ref for _, _, ref in checked}.values():
        if ref.parent in tagged_by_table:
            part = tagged_by_table[ref.parent].select(
                F.lit(ref.parent).alias("parent"), _key_text(ref.parent_columns).alias("value"), *_ID
            )
            offered = part if offered is None else offered.unionByName(part)
    if offered is None:
        return open_.drop("parent"), rejected.unionByName(open_.select(*_ID)).distinct()
    offered = keep(offered.join(wanted, ["parent", "value"], "left_semi").distinct(), "parents")
    # The rows of a response that name one parent share its answer, so the search takes them once.
    # A row of the same response always counts.
    asked = open_.select("parent", "value", *_ID).distinct()
    asked = keep(asked.join(offered, ["parent", "value", *_ID], "left_anti"), "asked")
    known = rejected.distinct().count()
    while True:
        accepted = offered.join(rejected, _ID, "left_anti").select("parent", "value").distinct()
        unanswered = keep(asked.join(accepted, ["parent", "value"], "left_anti"), "unanswered")
        rejected = keep(rejected.unionByName(unanswered.select(*_ID)).distinct(), "rejected")
        now = rejected.count()
        if now == known:
            violations = open_.join(unanswered, ["parent", "value", *_ID], "left_semi")
            return violations.select(*_BLAME, *VIOLATION_COLUMNS), rejected
        known = now


def own_violations(
    tagged_by_table: Mapping[str, DataFrame],
    rules: tuple[str, ...],
    suspects: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Violations that a response shows by itself (all but references), each once.

    `suspects` holds, per table, the rows of every response that may list a primary key twice
    (None: any may).
    """
    out = None
    for table, tagged in tagged_by_table.items():
        # Roster rows hold nothing but their key, which their load has checked.
        own = tuple(r for r in rules if table != "event_teams" or r not in ("required", "primary_key"))
        parts = [check_rows(tagged, table, own)] if set(own) & set(ROW_RULES) else []
        if "primary_key" in own:
            parts.append(check_primary_keys((suspects or tagged_by_table)[table], table))
        for part in parts:
            out = part if out is None else out.unionByName(part)
    return once(out)


def once(violations: DataFrame) -> DataFrame:
    """Repeated copies of one response give the same violations: keep each once."""
    return violations.dropDuplicates([*_BLAME, "table_name", "rule", "column_name", "value"])


def gate_responses(responses: DataFrame, rejected: DataFrame, violations: DataFrame) -> DataFrame:
    """One row per response: endpoint, fetched_at, accepted, n_violations."""
    counts = violations.groupBy(*_ID).agg(F.count(F.lit(1)).alias("n_violations"))
    marked = rejected.select(*_ID, F.lit(False).alias("accepted")).distinct()
    return (
        responses.select(*_ID)
        .distinct()
        .join(marked, _ID, "left")
        .join(counts, _ID, "left")
        .select(
            *_ID,
            F.coalesce("accepted", F.lit(True)).alias("accepted"),
            F.coalesce("n_violations", F.lit(0)).cast("long").alias("n_violations"),
        )
    )
