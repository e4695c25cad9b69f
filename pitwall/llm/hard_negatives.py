"""Hard negatives: rows of another label that an anchor finds nearly as close as a row of its own.

Scores are inner products of whole numbers: each component x counts as floor(scale * x).  For
every anchor, its closest rows of the same label are its positives.  For every positive, the
negatives are the closest rows of other labels whose score lies between two shares of the
positive's score.  Higher scores come first, then smaller ids.

Anchors are handled in blocks of bounded size, each against all rows:

1. The anchors of a block are put into clusters by direction.
2. Each batch of rows is sorted once per cluster by an upper bound of its score: a row at an
   angle t to the centre, in a cluster whose members lie within an angle m of it, scores at
   most |anchor| * |row| * cos(t - m).
3. Every anchor of the cluster walks this one list and stops when the bound shows that no later
   row can enter its result.  The results of earlier batches tighten that limit.

The clusters only decide how soon a walk ends; results are exact.  Each task keeps a few rows
per anchor, whatever the number of rows or of equal vectors.

Rows without an id, label or vector take no part, nor do vectors with a null or non-finite
component.  Of rows with one id, the one with the smallest vector and label counts.  A short
vector counts as filled up with zeros.  No anchors, or an empty table, give an empty result.
Scores must fit into 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from pitwall.llm.components import Scratch, saved

# Anchors per block, clusters per block, and rows that a walk takes at one step.
ANCHORS, CLUSTERS, STEP = 8192, 16, 1024
# Sums of products below this are exact in floating point.
EXACT = 2.0**53


@dataclass
class Searches:
    """What is looked for in one pass: one entry per search, and the anchors they start from."""

    anchors: np.ndarray  # one vector per anchor
    ids: np.ndarray  # of the anchors
    labels: np.ndarray  # of the anchors
    anchor: np.ndarray  # per search: the number of its anchor, ascending
    low: np.ndarray  # per search: the least score
    high: np.ndarray  # per search: the greatest score
    same_label: bool
    keep: int  # rows kept per search


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of integer rows, exact; fast as long as they are small enough."""
    if not len(a) or not len(b) or largest_norm(a) * largest_norm(b) < EXACT:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


def largest_norm(vectors: np.ndarray) -> float:
    return float(np.linalg.norm(vectors.astype(float), axis=1).max())


def directions(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(float)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def clusters_of(vectors: np.ndarray, n: int = CLUSTERS) -> tuple[np.ndarray, np.ndarray]:
    """Cluster of each vector, and the centres, by a few steps of k-means on directions."""
    units = directions(vectors)
    centres = units[np.linspace(0, len(units) - 1, min(n, len(units))).astype(int)]
    for _ in range(5):
        own = np.argmax(units @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, units)
        centres = directions(np.where(np.any(sums, axis=1, keepdims=True), sums, centres))
    return np.argmax(units @ centres.T, axis=1), centres


def best(search: np.ndarray, score: np.ndarray, ids: np.ndarray, keep: int) -> np.ndarray:
    """Places of the first `keep` entries of each search: higher scores, then smaller ids."""
    order = np.lexsort((ids, -score, search))
    ordered = search[order]
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(ordered) else ordered
    rank = np.arange(len(ordered)) - np.repeat(starts, np.diff(np.r_[starts, len(ordered)]))
    return order[rank < keep]


class Walk:
    """The best rows found so far for every search, updated batch by batch."""

    def __init__(self, searches: Searches):
        self.of = searches
        self.cluster, self.centres = clusters_of(searches.anchors)
        lean = np.einsum("ij,ij->i", directions(searches.anchors), self.centres[self.cluster])
        angle = np.arccos(np.clip(lean, -1, 1))
        self.spread = np.zeros(len(self.centres))
        np.maximum.at(self.spread, self.cluster, angle)
        self.norms = np.linalg.norm(searches.anchors.astype(float), axis=1)
        # found rows, and the score that a row must reach to enter each search
        self.found = [np.empty(0, np.int64)] * 3
        self.least = searches.low.astype(float)

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Let every cluster walk a batch of rows."""
        norms = np.linalg.norm(vectors.astype(float), axis=1)
        angles = np.arccos(np.clip(directions(vectors) @ self.centres.T, -1, 1))
        for cluster in range(len(self.centres)):
            lean = np.maximum(angles[:, cluster] - self.spread[cluster], 0)
            bound = norms * np.cos(lean)
            order = np.argsort(-bound)
            self.walk(cluster, ids[order], labels[order], vectors[order], bound[order])

    def walk(
        self, cluster: int, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, bound: np.ndarray
    ) -> None:
        of = self.of
        active = np.flatnonzero(self.cluster[of.anchor] == cluster)
        for at in range(0, len(ids), STEP):
            # a search is over when the bound, with room for rounding, is below what it needs
            reach = self.norms[of.anchor[active]] * bound[at]
            active = active[reach + 1e-6 * np.abs(reach) + 1e-6 >= self.least[active]]
            if not active.size:
                return
            anchors, place = np.unique(of.anchor[active], return_inverse=True)
            part = slice(at, at + STEP)
            scores = products(of.anchors[anchors], rows[part])[place]
            same = of.labels[of.anchor[active], None] == labels[part]
            fits = (
                (same == of.same_label)
                & (of.ids[of.anchor[active], None] != ids[part])
                & (scores >= np.ceil(self.least[active, None]))
                & (scores <= of.high[active, None])
            )
            search, row = np.nonzero(fits)
            if search.size:
                self.enter(active[search], scores[search, row], ids[part][row])

    def enter(self, search: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        """Add rows to the results and raise the limits of searches that are full."""
        keep = self.of.keep
        columns = [np.concatenate(c) for c in zip(self.found, (search, score, ids))]
        kept = best(*columns, keep)
        self.found = [c[kept] for c in columns]
        n = np.bincount(self.found[0], minlength=len(self.least))
        last = np.cumsum(n)[n == keep] - 1
        self.least[n == keep] = self.found[1][last]


def search_rows(rows: DataFrame, searches: Searches) -> DataFrame:
    """(search, score, id): the best rows of every search among all rows."""
    shared = rows.sparkSession.sparkContext.broadcast(searches)
    dimension = searches.anchors.shape[1]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        walk = Walk(shared.value)
        for batch in batches:
            if len(batch):
                vectors = filled(batch["vector"], dimension)
                walk.add(batch["id"].to_numpy(), batch["label"].to_numpy(), vectors)
        yield pd.DataFrame(dict(zip(("search", "score", "id"), walk.found)))

    found = rows.mapInPandas(run, "search long, score long, id long")
    order = Window.partitionBy("search").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= searches.keep)


def filled(vectors: pd.Series, dimension: int) -> np.ndarray:
    """Vectors as one matrix, short ones filled up with zeros."""
    out = np.zeros((len(vectors), dimension), np.int64)
    for row, vector in enumerate(vectors):
        out[row, : len(vector)] = vector
    return out


def whole_numbers(df: DataFrame, vector: str, label: str, key: str, scale: int) -> DataFrame:
    """(id, label, vector) of the rows that take part, each id once."""
    value = F.col(f"`{vector}`")
    usable = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = df.where(usable & F.col(f"`{key}`").isNotNull() & F.col(f"`{label}`").isNotNull()).select(
        F.col(f"`{key}`").cast("long").alias("id"),
        F.struct(
            F.transform(value, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
            F.col(f"`{label}`").cast("long").alias("label"),
        ).alias("row"),
    )
    return rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.label", "row.vector")


def hard_negatives(
    df: DataFrame,
    is_anchor: Column,
    *,
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
    scale: int = 256,
    vector: str = "embedding",
    label: str = "label",
    key: str = "vec_id",
) -> DataFrame:
    """Negatives of every (anchor, positive): one row each, ranked from 1.

    `is_anchor` is a condition on the column `id`.  Negatives score between `low` and `high`
    percent of the positive.
    """
    spark = df.sparkSession
    with Scratch(spark, "hard-negatives") as scratch:
        rows = scratch.save(whole_numbers(df, vector, label, key, scale), "vectors")
        dimension = rows.agg(F.max(F.size("vector"))).first()[0] or 0
        anchors = rows.where(is_anchor)
        n_blocks = -(-anchors.count() // ANCHORS)
        block = F.pmod(F.xxhash64("id"), F.lit(max(n_blocks, 1)))
        found = None
        for number in range(n_blocks):
            own = anchors.where(block == number).orderBy("label", "id").toPandas()
            if own.empty:
                continue
            vectors, ids, labels = filled(own["vector"], dimension), own["id"].to_numpy(), own["label"].to_numpy()
            everything = np.full(len(own), 2.0**63)
            each = np.arange(len(own))
            near = search_rows(
                rows, Searches(vectors, ids, labels, each, -everything, everything, True, positives)
            )
            near = near.orderBy("search", "rank").toPandas()
            score = near["score"].to_numpy()
            # The limits as whole numbers: negative scores have no room between them.
            searches = Searches(
                vectors, ids, labels, near["search"].to_numpy(),
                -(-score * low // 100), score * high // 100, False, negatives,
            )
            pairs = pd.DataFrame(
                {
                    "search": np.arange(len(near)),
                    "anchor_id": ids[near["search"]],
                    "positive_id": near["id"],
                    "positive_score": score,
                }
            )
            pairs = spark.createDataFrame(
                pairs, "search long, anchor_id long, positive_id long, positive_score long"
            )
            part = scratch.save(
                search_rows(rows, searches)
                .join(pairs, "search")
                .select(
                    "anchor_id",
                    "positive_id",
                    "rank",
                    F.col("id").alias("negative_id"),
                    "positive_score",
                    F.col("score").alias("negative_score"),
                ),
                "negatives",
            )
            found = part if found is None else found.unionByName(part)
        if found is None:
            return spark.createDataFrame(
                [],
                "anchor_id long, positive_id long, rank int, negative_id long, positive_score long,"
                " negative_score long",
            )
        return saved(found, "hard-negatives")
