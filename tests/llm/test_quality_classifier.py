"""Quality classifier: held-out texts, calibration and odd rows."""

import numpy as np
import pytest

from pitwall.llm import quality_classifier as classifier
from rows import ODD, documents, prose


def labelled(spark, seeds):
    texts = [prose(i, 60 + i % 50) for i in seeds]
    texts = [t if i % 3 else " ".join(f"{w}$$$" for w in t.split()) for i, t in enumerate(texts)]
    found = classifier.statistics(documents(spark, texts))
    return found.selectExpr("statistics", "if(doc.doc_id % 3 = 0, 0, 1) label")


@pytest.fixture(scope="module")
def model(spark):
    rows = labelled(spark, range(300))
    return classifier.fit(rows.unionByName(rows.limit(3).selectExpr("statistics", "cast(null as int) label")))


def test_held_out_texts(spark, model):
    scored = classifier.score(labelled(spark, range(500, 560)), model).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    assert np.mean([(r.score >= 0.5) == (r.label == 1) for r in scored]) >= 0.95


def test_odd_rows_have_a_score(spark, model):
    found = classifier.score(classifier.statistics(documents(spark, ODD, score="clash")), model)
    rows = found.orderBy("doc.doc_id").collect()
    assert len(rows) == len(ODD) and all(0 <= r.score <= 1 for r in rows)
    assert rows[5].score == rows[6].score and rows[0].score == rows[1].score


def test_summed_equations_give_the_ridge_solution(spark, model):
    """The weights solve the same equations as one fit over all rows in memory."""
    rows = labelled(spark, range(300)).collect()
    known = model.features(np.array([r.statistics for r in rows]))
    label = np.array([r.label for r in rows], float)
    ridge = classifier.RIDGE * len(rows) / classifier.FEATURES * np.eye(known.shape[1])
    expected = np.linalg.solve(known.T @ known + ridge, known.T @ label)
    assert known @ model.weights[-1] == pytest.approx(known @ expected, abs=1e-6)


def test_isotonic_steps():
    raw, share = classifier.isotonic(
        np.array([0.0, 1.0, 2.0, 3.0]), np.array([0.0, 1.0, 0.0, 2.0]), np.array([1.0, 1.0, 1.0, 2.0])
    )
    assert raw.tolist() == [0.0, 1.5, 3.0] and share.tolist() == [0.0, 0.5, 1.0]


def test_without_labels_every_score_is_a_half(spark):
    found = classifier.statistics(documents(spark, ["a", "b"]))
    model = classifier.fit(found.selectExpr("statistics", "cast(null as int) label"))
    assert [r.score for r in classifier.score(found, model).collect()] == [0.5, 0.5]
