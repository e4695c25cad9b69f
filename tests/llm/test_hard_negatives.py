"""Hard negatives against a plain search over all pairs."""

from math import floor, inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.llm import hard_negatives as H

DDL = "vec_id long, embedding array<float>, label int, score string"


def plainly(rows, positives=5, negatives=10):
    rows = {
        i: ([floor(256 * float(np.float32(x))) for x in v], c)
        for i, v, c, _ in rows
        if None not in (i, v, c) and all(x is not None and abs(x) < inf for x in v)
    }
    out = set()
    for anchor, (vector, label) in rows.items():
        if anchor % 10:
            continue
        ranked = sorted(
            (-sum(x * y for x, y in zip(vector, v)), i) for i, (v, _) in rows.items() if i != anchor
        )
        for p, positive in [(-s, i) for s, i in ranked if rows[i][1] == label][:positives]:
            fit = [
                (-s, i) for s, i in ranked
                if rows[i][1] != label and 30 * p <= 100 * -s <= 90 * p
            ]
            out |= {(anchor, positive, k + 1, i, p, s) for k, (s, i) in enumerate(fit[:negatives])}
    return out


@pytest.mark.parametrize("step", [7, 1024])
def test_equals_search_over_all_pairs(spark, monkeypatch, step):
    """Random vectors around a few centres, with equal, odd and incomplete ones among them."""
    monkeypatch.setattr(H, "STEP", step)
    monkeypatch.setattr(H, "ANCHORS", 20)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, 6))
    rows = [
        (i, [float(x) for x in centres[i % 4] + rng.normal(size=6) * 0.7], int(rng.integers(3)), "x")
        for i in range(300)
    ]
    rows += [(300 + i, rows[10][1], i % 2, "x") for i in range(40)]
    rows += [(400, [1.0, nan, 0.0], 1, "x"), (401, [1.0, inf, 0.0], 1, "x"),
             (402, None, 1, "x"), (403, [1.0, None, 0.0], 1, "x"), (404, rows[0][1], None, "x"),
             (None, rows[0][1], 1, "x"), (410, [], 1, "x"), (411, [2.0], 2, "x")]
    df = spark.createDataFrame(rows + rows[:3], DDL)
    found = H.hard_negatives(df, F.col("id") % 10 == 0).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == plainly(rows)


def test_large_scores_are_exact():
    a = np.array([[2**30 + 1, 3]])
    assert H.products(a, a)[0, 0] == (2**30 + 1) ** 2 + 9


def test_empty_table(spark):
    assert H.hard_negatives(spark.createDataFrame([], DDL), F.col("id") % 10 == 0).count() == 0
