"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A sound conversation is an optional system turn followed by one or more pairs of a user's and an
assistant's turn, or nothing.  Turns are judged in their order; the first fault that fits counts:

* `blank`: no character besides white space;
* `duplicate`: an earlier turn has the same role and text;
* `truncated`: the last character besides white space is none of `.`, `!`, `?`.

Edits are Keep (cost 0), Rerole to user or assistant (1), Delete (2) and Insert an empty turn of
the user or assistant (5).  Blank and duplicate turns must go; a truncated turn that stays costs 5
more.  Of the cheapest repairs, the one whose edits' initials come first in ASCII is taken.

The search is depth-first branch and bound.  An explicit stack holds the open prefixes; a bound
on the cost of every remaining suffix cuts those that cannot reach the best total; and a table of
the (turn, last role) places reached so far cuts every prefix that a better one has preceded.
Branches are tried in ASCII order, so the first prefix to reach a place is the best one there.

Texts never meet in one task: the search sees one narrow row per turn, and repaired turns take
their texts in a join.  Turns without a number come first; turns with one number are ordered by
role, then by a digest of role and text.  Null roles and texts count as one space.  Turns
without a conversation id form one conversation.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from pitwall.llm.components import saved

SPACES = " \t\n\x0b\x0c\r"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
RETYPE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5

# The last role so far: none, system, user or assistant; and the role that may follow it.
NONE, SYSTEM, USER, ASSISTANT = range(4)
NEXT = [USER, USER, ASSISTANT, USER]
NAMES = {USER: "user", ASSISTANT: "assistant"}
LEGAL_PAIRS = ("su", "ua", "au")
NEVER = float("inf")


def follows(last: int, initial: str) -> int | None:
    """The state after keeping a turn whose role starts with `initial`; None if it can't stay."""
    if last == NONE and initial == "s":
        return SYSTEM
    return NEXT[last] if initial == NAMES[NEXT[last]][0] else None


def choices(last: int, initial: str, fault: str | None) -> list[tuple[str, int, int]]:
    """Edits of one turn as (initial of the edit, cost, state after it), in ASCII order."""
    out = [("D", DELETE, last)]
    if fault in (BLANK, DUPLICATE):
        return out
    extra = CUT_OFF if fault == TRUNCATED else 0
    kept = follows(last, initial)
    if kept is not None:
        out.append(("K", extra, kept))
    return [*out, ("R", RETYPE + extra, NEXT[last])]


def suffix_bounds(turns: list[tuple[str, str | None]]) -> list[list[float]]:
    """The least cost of finishing from each turn and state."""
    bounds = [[0, NEVER, NEVER, 0]]

    def with_inserts(costs: list[float]) -> list[float]:
        for _ in range(2):
            costs = [min(cost, INSERT + costs[NEXT[at]]) for at, cost in enumerate(costs)]
        return costs

    bounds[0] = with_inserts(bounds[0])
    for initial, fault in reversed(turns):
        after = bounds[-1]
        bounds.append(
            with_inserts(
                [min(c + after[to] for _, c, to in choices(at, initial, fault)) for at in range(4)]
            )
        )
    return bounds[::-1]


def cheapest_edits(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and edits of the best repair of turns given as (role's initial, fault)."""
    bounds = suffix_bounds(turns)
    least = bounds[0][NONE]
    reached: set[tuple[int, int]] = set()
    edits: list[str] = []
    stack = [(0, NONE, 0, 0, "")]
    while stack:
        at, last, cost, depth, edit = stack.pop()
        if cost + bounds[at][last] > least or (at, last) in reached:
            continue
        reached.add((at, last))
        edits[max(depth - 1, 0) :] = edit
        if at == len(turns) and last in (NONE, ASSISTANT):
            break
        branches = [("I", INSERT, NEXT[last], at)]
        if at < len(turns):
            branches += [(e, c, to, at + 1) for e, c, to in choices(last, *turns[at])]
        for name, extra, to, then in sorted(branches, reverse=True):
            stack.append((then, to, cost + extra, depth + 1, name))
    return int(least), "".join(edits)


def applied(edits: str, turns: list[tuple[str, str | None]], rows: list[int]) -> list[dict]:
    """The repaired turns: the row that a turn comes from and its new role, each null if none."""
    out, last, at = [], NONE, 0
    for edit in edits:
        source = None
        if edit != "I":
            source, at = rows[at], at + 1
        if edit == "K":
            last = follows(last, turns[at - 1][0])
            out.append({"row": source, "role": None})
        elif edit != "D":
            last = NEXT[last]
            out.append({"row": source, "role": NAMES[last]})
    return out


def repair(turns: list[dict]) -> dict:
    """One conversation's counts, cost, edits and repaired turns from its narrow rows in order."""
    seen: set[bytes] = set()
    judged = []
    for turn in turns:
        repeated = turn["digest"] in seen
        seen.add(turn["digest"])
        fault = BLANK if turn["blank"] else DUPLICATE if repeated else TRUNCATED if turn["cut"] else None
        judged.append(((turn["role"] or " ")[0], fault))
    numbers = {t["turn"] for t in turns} - {None}
    faults = [fault for _, fault in judged]
    pairs = [a + b for (a, _), (b, _) in zip(judged, judged[1:])]
    cost, edits = cheapest_edits(judged)
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{fault: faults.count(fault) for fault in (BLANK, DUPLICATE, TRUNCATED)},
        "illegal": sum(pair not in LEGAL_PAIRS for pair in pairs),
        "cost": cost,
        "audit": edits,
        "turns": applied(edits, judged, [t["row"] for t in turns]),
    }


RESULT = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "turns array<struct<row: long, role: string>>"
)


def in_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[object, list[dict]]]:
    """Rows of batches that are sorted by a key, group by group."""
    now, held = None, []
    for batch in batches:
        for row in batch.to_pylist():
            if held and row[key] != now:
                yield now, held
                held = []
            now = row[key]
            held.append(row)
    if held:
        yield now, held


def find_repairs(turns: DataFrame, kind: str) -> DataFrame:
    """One row per conversation from turns as (conversation, turn, role, text, row)."""
    end = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    narrow = turns.select(
        "conversation",
        "turn",
        "role",
        F.unhex(F.sha2(F.concat_ws("\n", F.length("role"), "role", "text"), 256)).alias("digest"),
        (end == "").alias("blank"),
        (~end.isin(".", "!", "?")).alias("cut"),
        "row",
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conversation, rows in in_groups(batches, "conversation"):
            yield pa.RecordBatch.from_pylist([{"conversation": conversation} | repair(rows)], schema)

    fields = f"conversation {kind}, {RESULT}"
    schema = to_arrow(turns.sparkSession, fields)
    ordered = narrow.repartition("conversation").sortWithinPartitions(
        "conversation", "turn", "role", "digest"
    )
    return ordered.mapInArrow(run, fields)


def to_arrow(spark: SparkSession, fields: str) -> pa.Schema:
    return to_arrow_schema(spark.createDataFrame([], fields).schema)


def repair_conversations(
    df: DataFrame,
    *,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Repairs, one row per conversation, and the repaired turns.

    Repairs have the conversation's id, the numbers of `gaps` in its turn numbers, of each fault
    and of `illegal` neighbours, the `cost` and the edits' initials (`audit`).  Repaired turns
    have the conversation's id, `position` from 0, `role` and `text`.
    """
    kind = df.select(F.col(f"`{conversation}`")).schema[0].dataType.simpleString()
    turns = saved(
        df.select(
            F.col(f"`{conversation}`").alias("conversation"),
            F.col(f"`{turn}`").cast("long").alias("turn"),
            F.coalesce(F.col(f"`{role}`"), F.lit(" ")).alias("role"),
            F.coalesce(F.col(f"`{text}`"), F.lit(" ")).alias("text"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "turns",
    )
    repairs = saved(find_repairs(turns, kind), "repairs")
    named = F.col("conversation").alias(conversation)
    placed = repairs.select("conversation", F.posexplode("turns").alias("position", "new"))
    texts = turns.select("row", F.col("role").alias("old_role"), "text")
    repaired = placed.join(texts, F.col("new.row") == F.col("row"), "left").select(
        named,
        "position",
        F.coalesce("new.role", "old_role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return repairs.select(named, *[c for c in repairs.columns[1:] if c != "turns"]), repaired


def digests(repaired: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """SHA-256 of the repaired turns of each conversation: `role:text`, joined by line breaks.

    The turns of a conversation stream through its digest one by one.
    """
    kind = repaired.schema[conversation].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for batch in batches:
            out = []
            for key, at, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if at == 0:
                    if digest:
                        out.append((now, digest.hexdigest()))
                    now, digest = key, hashlib.sha256()
                digest.update(("\n" * (at > 0) + f"{role}:{text}").encode())
            yield rows(out)
        if digest:
            yield rows([(now, digest.hexdigest())])

    def rows(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in found], schema)

    fields = f"`{conversation}` {kind}, repaired_sha256 string"
    schema = to_arrow(repaired.sparkSession, fields)
    columns = repaired.select(conversation, "position", "role", "text")
    ordered = columns.repartition(conversation).sortWithinPartitions(conversation, "position")
    return ordered.mapInArrow(run, fields)
