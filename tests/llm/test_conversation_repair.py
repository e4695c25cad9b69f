"""Repairs against trying every sequence of edits.  All turns are made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from pitwall.llm import conversation_repair as R

DDL = "conv_id long, turn long, role string, text string, row int, digest string"


def all_repairs(turns, inserts=2):
    """(cost, audit, roles) of every sequence of edits with up to `inserts` insertions."""
    per_turn = []
    for initial, fault in turns:
        extra = 5 if fault == "truncated" else 0
        ways = [("D", 2, "")]
        if fault not in ("blank", "duplicate"):
            ways += [("K", extra, initial), ("R", 1 + extra, "u"), ("R", 1 + extra, "a")]
        per_turn.append(ways)
    for edits in itertools.product(*per_turn):
        for n in range(inserts + 1):
            for places in itertools.combinations_with_replacement(range(len(turns) + 1), n):
                for roles in itertools.product("ua", repeat=n):
                    done = []
                    for at in range(len(turns) + 1):
                        done += [("I", 5, r) for p, r in zip(places, roles) if p == at]
                        done += edits[at : at + 1]
                    yield (
                        sum(c for _, c, _ in done), "".join(e for e, _, _ in done),
                        "".join(r for _, _, r in done),
                    )


def test_finds_the_best_of_all_repairs():
    rng = random.Random(3)
    for _ in range(150):
        turns = [
            (rng.choice("suuaax"), rng.choice([None, None, None, "blank", "duplicate", "truncated"]))
            for _ in range(rng.randint(0, 4))
        ]
        allowed = [r for r in all_repairs(turns) if re.fullmatch("(s?(ua)+)?", r[2])]
        assert R.cheapest_edits(turns) == min(allowed)[:2], turns


def test_long_conversation_takes_time_in_proportion():
    turns = [("u", "truncated" if i % 7 == 0 else None) for i in range(30_000)]
    cost, edits = R.cheapest_edits(turns)
    assert len(edits) >= 30_000 and cost > 0


def test_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"),
        (1, 3, "assistant", " \n"), (1, 4, "assistant", "Hi!\n"),
        (2, None, "user", None), (2, None, None, None),
        (3, 5, "assistant", "So it is."), (3, 2, "user", "no end"), (3, 9, "tool", "Done."),
        (None, 0, "user", "Who?"), (None, 1, "assistant", "Me."),
    ]
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], DDL)
    repairs, repaired = R.repair_conversations(df)
    found = {r[0]: tuple(r)[1:] for r in repairs.collect()}
    assert found[1] == (1, 1, 1, 0, 2, 4, "KKDDK")
    assert found[2] == (0, 2, 0, 0, 1, 4, "DD")
    assert found[3] == (5, 0, 0, 1, 1, 4, "DRR")
    assert found[None] == (0, 0, 0, 0, 0, 0, "KK")
    turns = {}
    for r in repaired.orderBy("position").collect():
        turns.setdefault(r[0], []).append(f"{r.role}:{r.text}")
    assert turns[1] == ["system:Be kind.", "user:Hello?", "assistant:Hi!\n"]
    assert turns[3] == ["user:So it is.", "assistant:Done."]
    wanted = {k: hashlib.sha256("\n".join(v).encode()).hexdigest() for k, v in turns.items()}
    assert {r[0]: r[1] for r in R.digests(repaired).collect()} == wanted


def test_empty_table(spark):
    repairs, repaired = R.repair_conversations(spark.createDataFrame([], DDL))
    assert repairs.count() == repaired.count() == R.digests(repaired).count() == 0


@pytest.mark.parametrize("text, fault", [("", "blank"), ("a.", None), ("a. \r\n", None), ("a ", "truncated")])
def test_faults_of_texts(spark, text, fault):
    df = spark.createDataFrame([(1, 0, "user", text, 1, "x")], DDL)
    row = R.repair_conversations(df)[0].first()
    assert [f for f in ("blank", "duplicate", "truncated") if row[f]] == ([fault] if fault else [])
