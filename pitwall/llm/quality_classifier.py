"""Quality classifier: a Gaussian kernel on document statistics.

Random Fourier features approximate the kernel, so that kernel ridge regression becomes a
linear fit.  Every task sums the normal equations over its own rows; only these sums, whose
size depends on the number of features alone, are added up and solved.  The sums are kept per
fold: leaving a fold out is a subtraction, and the scores so obtained for its rows calibrate
the classifier by isotonic regression.

`statistics` reads whole texts.  A null text counts as empty; empty texts have statistics and
a score like others.  Rows without a label do not take part in the fit.  Without any label,
every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pitwall.llm.texts import code_blocks, map_texts

SYMBOLS = "#*$%&|<>"
STATISTICS = (
    "log_words",
    "word_length",
    "capitals",
    "digits",
    "symbols",
    "exclamations",
    "stops",
    "line_breaks",
    "different_words",
    "different_lines",
)
FEATURES, FOLDS, RIDGE = 128, 4, 1e-3
# Statistics beyond this many standard deviations count as that many.
FARTHEST = 5.0
SCORE_STEPS = 1000

_kinds: np.ndarray | None = None


def character_kinds() -> np.ndarray:
    """For each code point: 1 capital, 2 digit, 3 symbol, 4 ! or ?, 5 stop, 6 line break, else 0."""
    global _kinds
    if _kinds is None:
        _kinds = np.fromiter(map(str.isupper, map(chr, range(0x110000))), np.uint8, 0x110000)
        for kind, members in enumerate(("0123456789", SYMBOLS, "!?", ".,;:", "\n"), 2):
            _kinds[[ord(c) for c in members]] = kind
    return _kinds


def measure(texts: list[str | None]) -> np.ndarray:
    """The STATISTICS of each text."""
    kinds = np.zeros((len(texts), 7))
    for codes, rows in code_blocks(texts):
        cells = np.bincount(rows * 7 + character_kinds()[codes], minlength=kinds.size)
        kinds += cells.reshape(kinds.shape)
    chars = np.maximum(kinds.sum(axis=1), 1)
    words, different = np.zeros(len(texts)), np.zeros((len(texts), 2))
    for i, text in enumerate(texts):
        found, lines = (text or "").split(), (text or "").split("\n")
        words[i] = len(found)
        different[i] = len(set(found)) / max(len(found), 1), len(set(lines)) / len(lines)
    return np.column_stack(
        [np.log1p(words), chars / np.maximum(words, 1), kinds[:, 1:] / chars[:, None], different]
    )


def statistics(
    df: DataFrame, *, text: str = "text", carry: Iterable[str] | None = None
) -> DataFrame:
    """Each row with the array `statistics` of its text."""
    return map_texts(
        df,
        [("statistics", "array<double>")],
        lambda texts: {"statistics": list(measure(texts))},
        text=text,
        carry=carry,
    )


@dataclass
class QualityModel:
    """Scale of the statistics, random directions, weights per fold and overall, calibration."""

    mean: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    shifts: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    score: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """The random Fourier features of each row, and a constant."""
        scaled = np.clip((statistics - self.mean) / self.spread, -FARTHEST, FARTHEST)
        waves = np.sqrt(2 / FEATURES) * np.cos(scaled @ self.directions + self.shifts)
        return np.column_stack([waves, np.ones(len(statistics))])

    def predict(self, statistics: np.ndarray) -> np.ndarray:
        """The calibrated score of each row."""
        return np.interp(self.features(statistics) @ self.weights[-1], self.raw, self.score)


def isotonic(raw: np.ndarray, hits: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centres and shares of hits of the blocks of a rising step function (ascending `raw`)."""
    blocks: list[tuple[float, float, float]] = []
    for x, hit, count in zip(raw * n, hits, n):
        while blocks and blocks[-1][1] * count >= hit * blocks[-1][2]:
            before = blocks.pop()
            x, hit, count = x + before[0], hit + before[1], count + before[2]
        blocks.append((x, hit, count))
    total, hit, count = np.array(blocks).T
    return total / count, hit / count


def rows_of(batch: pa.RecordBatch, column: int = 0) -> np.ndarray:
    """An array column as a matrix."""
    flat = batch.column(column).flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(batch.num_rows, -1)


def fit(labelled: DataFrame, *, label: str = "label", seed: int = 11) -> QualityModel:
    """A model of (statistics, label), where the label is 0 or 1."""
    rows = labelled.where(F.col(label).isNotNull()).select(
        "statistics",
        F.col(label).cast("double").alias("label"),
        F.pmod(F.xxhash64("statistics"), F.lit(FOLDS)).alias("fold"),
    )
    width = len(STATISTICS)
    each = [F.col("statistics")[i] for i in range(width)]
    scale = rows.agg(*map(F.avg, each), *map(F.stddev_pop, each)).first()
    random = np.random.default_rng(seed)
    model = QualityModel(
        mean=np.array([x or 0.0 for x in scale[:width]]),
        spread=np.array([x or 1.0 for x in scale[width:]]),
        directions=random.normal(0, 1 / np.sqrt(width), (width, FEATURES)),
        shifts=random.uniform(0, 2 * np.pi, FEATURES),
        weights=np.zeros((FOLDS + 1, FEATURES + 1)),
        raw=np.zeros(1),
        score=np.full(1, 0.5),
    )
    if scale[0] is None:
        return model

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The sums of one task: per fold, the products of features with features and label."""
        sums = np.zeros((FOLDS, FEATURES + 1, FEATURES + 2))
        for batch in batches:
            known, fold = model.features(rows_of(batch)), batch.column(2).to_numpy()
            both = np.column_stack([known, batch.column(1).to_numpy()])
            for i in range(FOLDS):
                sums[i] += known[fold == i].T @ both[fold == i]
        at = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums.ravel()[at])], ["at", "value"])

    found = rows.mapInArrow(equations, "at long, value double").groupBy("at").agg(F.sum("value"))
    sums = np.zeros((FOLDS, FEATURES + 1, FEATURES + 2))
    for at, value in found.collect():
        sums.flat[at] = value
    for i in range(FOLDS + 1):
        rest = sums.sum(axis=0) - (sums[i] if i < FOLDS else 0)
        n = max(rest[-1, -2], 1.0)
        system = rest[:, :-1] + RIDGE * n / FEATURES * np.eye(FEATURES + 1)
        model.weights[i] = np.linalg.solve(system, rest[:, -1])

    def left_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each row's score by the weights that have not seen its fold, in steps."""
        for batch in batches:
            known, fold = model.features(rows_of(batch)), batch.column(2).to_numpy()
            raw = np.clip((known * model.weights[fold]).sum(axis=1), -1, 2)
            step = np.round(raw * SCORE_STEPS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(step), batch.column(1)], ["step", "label"])

    steps = (
        rows.mapInArrow(left_out, "step long, label double")
        .groupBy("step")
        .agg(F.sum("label").alias("hits"), F.count("*").alias("n"))
        .toPandas()
        .sort_values("step")
    )
    model.raw, model.score = isotonic(
        steps["step"].to_numpy() / SCORE_STEPS, steps["hits"].to_numpy(), steps["n"].to_numpy()
    )
    return model


def score(df: DataFrame, model: QualityModel) -> DataFrame:
    """Rows of `statistics` with `score`, the calibrated probability of label 1."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def predict(column: pd.Series) -> pd.Series:
        return pd.Series(shared.value.predict(np.stack(column)) if len(column) else [])

    return df.withColumn("score", predict("statistics"))
