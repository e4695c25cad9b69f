"""Near-duplicate documents by b-bit MinHash.

Documents whose sets of word shingles have a Jaccard similarity of at least the threshold
are linked; linked documents form a component, and its smallest document id is kept.

1. Each text gets 128 minima of hashed shingles.  Bands of 4 whole minima are the keys for
   candidates; of every minimum only the low 2 bits are stored, packed into four longs.
2. Texts with equal sets are one node from here on, however many copies there are.
3. Under each shared band key, every node is estimated against one node (the first in an
   order of the key's own) from the packed bits, corrected for chance collisions.  The most
   similar of all these is confirmed on the full sets of 64-bit shingle hashes.
4. Under each key that still holds several components, the members outside the largest one are
   compared with another member of it, and so on while that joins many of them.  A large group
   of copies so grows together at a few comparisons per member and not one per pair.
5. What then still lies apart under a shared key is compared with all others there, first by
   the packed bits and then on the full sets, so that no link is missed.  Left out are texts
   with too many shingles that no other text in question has: they can have no partner.

At a similarity of 0.8, a pair shares no band key with a probability of 5 in 10^8, and the
packed bits turn it away with about 1 in 10^6.  Both fall quickly for more similar texts.

Null texts and texts without a word have an empty set and are linked with nothing.  Rows
that repeat a document are in its component.  Rows without an id count as members but never
name a component that has any id.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from pitwall.llm.components import Scratch, components, saved
from pitwall.llm.shingles import bit_set, in_bit_set, mix, shingle_set, word_hashes
from pitwall.llm.texts import map_texts

BANDS, ROWS = 32, 4
HASHES = BANDS * ROWS
LOW_BITS = 2
# Candidates need at least this similarity by their packed bits: for texts of 0.8 it is five
# standard deviations (0.042) below the mean.
MIN_SIMILAR = 0.59
FILTER_BITS = 26
# Turns of comparing go on while they join at least this share of the components outside.
LEAST_JOINED = 0.02

# Writes an intermediate table under a name and reads it back.
Save = Callable[[DataFrame, str], DataFrame]

_seeds = np.random.default_rng(7).integers(1, 1 << 63, (2, HASHES, 1), np.uint64)
FACTORS, OFFSETS = _seeds[0] * np.uint64(2) + np.uint64(1), _seeds[1]


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of a shingle set under each hash function."""
    lowest = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, shingles.size, 4096):
        values = shingles[None, at : at + 4096] * FACTORS + OFFSETS
        np.minimum(lowest, values.min(axis=1), out=lowest)
    return mix(lowest)


def set_id(shingles: np.ndarray) -> bytes | None:
    """Name of a shingle set: equal sets have equal names; None for an empty set."""
    if not shingles.size:
        return None
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def signatures(
    df: DataFrame, shingle_words: int, *, text: str = "text", carry: Iterable[str] | None = None
) -> DataFrame:
    """Per text: `n_shingles`, `node` (the name of its set), `bands` and packed `bits`."""
    band = np.arange(BANDS, dtype=np.uint64)

    def compute(texts):
        out = {"n_shingles": [], "node": [], "bands": [], "bits": []}
        for text in texts:
            shingles = shingle_set(word_hashes(text), shingle_words)
            out["n_shingles"].append(shingles.size)
            out["node"].append(set_id(shingles))
            if not shingles.size:
                out["bands"].append(None)
                out["bits"].append(None)
                continue
            lowest = minima(shingles)
            keys = band
            for row in lowest.reshape(BANDS, ROWS).T:
                keys = mix(keys * np.uint64(31) + row)
            out["bands"].append(keys.view(np.int64))
            low = (lowest[:, None] >> np.arange(LOW_BITS, dtype=np.uint64)).astype(np.uint8) & 1
            out["bits"].append(np.packbits(low).view(np.int64))
        return out

    fields = [
        ("n_shingles", "long"),
        ("node", "binary"),
        ("bands", "array<long>"),
        ("bits", "array<long>"),
    ]
    return map_texts(df, fields, compute, text=text, carry=carry)


def agreement(a: str, b: str) -> Column:
    """Share of the minima whose stored low bits are equal."""
    pairs = int("01" * 32, 2)
    different = F.lit(0)
    for i in range(HASHES * LOW_BITS // 64):
        x = F.col(a)[i].bitwiseXOR(F.col(b)[i])
        either = x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(pairs))
        different = different + F.bit_count(either)
    return 1 - different / HASHES


def similarity(a: str, b: str) -> Column:
    """Jaccard similarity estimated from packed bits, corrected for chance collisions."""
    chance = 1 / (1 << LOW_BITS)
    return (agreement(a, b) - chance) / (1 - chance)


def short_name(node: bytes | None) -> int:
    """The first 7 bytes of a set's name as a number."""
    return int.from_bytes((node or b"")[:7], "big")


def shingle_sets(
    nodes: DataFrame, df: DataFrame, shingle_words: int, text: str, save: Save
) -> DataFrame:
    """(node, shingles): the full shingle sets of the given nodes, taken from the texts again.

    A bit set of fixed size tells the tasks which texts may be asked for.
    """
    number = F.conv(F.hex(F.substring("node", 1, 7)), 16, 10).cast("long").alias("number")
    wanted = df.sparkSession.sparkContext.broadcast(
        bit_set(nodes.select(number), "number", FILTER_BITS)
    )

    def compute(texts):
        sets = [shingle_set(word_hashes(t), shingle_words) for t in texts]
        names = [set_id(s) for s in sets]
        numbers = np.array([short_name(n) for n in names], np.uint64)
        asked = in_bit_set(wanted.value, numbers, FILTER_BITS)
        return {
            "node": [n if a else None for n, a in zip(names, asked)],
            "shingles": [s.view(np.int64) if a else None for s, a in zip(sets, asked)],
        }

    fields = [("node", "binary"), ("shingles", "array<long>")]
    found = map_texts(df, fields, compute, text=text, carry=[]).where("node is not null")
    return save(found.groupBy("node").agg(F.first("shingles").alias("shingles")), "shingle-sets")


def similar_enough(a: str, b: str, threshold: int) -> Column:
    """Whether two full sets have a Jaccard similarity of at least `threshold` percent."""
    shared = F.size(F.array_intersect(a, b))
    return (100 + threshold) * shared >= threshold * (F.size(a) + F.size(b))


def most_similar(pairs: DataFrame) -> DataFrame:
    """Of pairs (a, b, similar), the most similar `b` of each `a` that may reach the threshold."""
    return (
        pairs.where((F.col("a") != F.col("b")) & (F.col("similar") >= MIN_SIMILAR))
        .groupBy("a")
        .agg(F.max_by("b", F.struct("similar", "b")).alias("b"))
    )


def confirmed(pairs: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    return (
        pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b")
        .where(similar_enough("left", "right", threshold))
        .select("a", "b")
    )


def still_apart(members: DataFrame, turn: int) -> DataFrame:
    """Members of the keys that hold several components, with one `leader` of the largest.

    `members` has band, node, bits and component.  The leader changes with `turn` and key.
    """
    order = F.xxhash64("node", "band", F.lit(turn))
    largest = (
        members.groupBy("band", "component")
        .agg(F.count("*").alias("n"), F.min_by(F.struct("node", "bits"), order).alias("leader"))
        .groupBy("band")
        .agg(
            F.max_by(F.struct("component", "leader"), F.struct("n", "component")).alias("top"),
            F.count("*").alias("kinds"),
        )
        .where("kinds > 1")
    )
    return members.join(largest, "band").select(
        *members.columns, F.col("top.component").alias("largest"), F.col("top.leader").alias("leader")
    )


def relabelled(members: DataFrame, links: DataFrame, save: Save) -> DataFrame:
    """Members after joining the components that `links` (pairs of components) connect."""
    merged = components(links, save).select(
        F.col("node").alias("component"), F.col("component").alias("merged")
    )
    return (
        members.join(merged, "component", "left")
        .withColumn("component", F.coalesce("merged", "component"))
        .drop("merged")
    )


def may_have_partner(apart: DataFrame, threshold: int) -> DataFrame:
    """Rows (largest, component, node, bits, shingles) that can be similar enough to another.

    A partner shares at least `threshold` percent of a text's shingles.  A text is left out if
    fewer of them occur in any other text.  The shingles of more than one text are kept as a
    bit set of fixed size; where two fall on one bit, a text only stays in.
    """
    sets = apart.select("node", "shingles").dropDuplicates(["node"])
    common = (
        sets.select(F.explode("shingles").alias("shingle")).groupBy("shingle").count().where("count > 1")
    )
    shared = apart.sparkSession.sparkContext.broadcast(bit_set(common, "shingle", FILTER_BITS))

    @F.pandas_udf("boolean")
    def enough(shingles: pd.Series) -> pd.Series:
        return shingles.map(
            lambda s: 100 * int(in_bit_set(shared.value, s, FILTER_BITS).sum()) >= threshold * len(s)
        ).astype(bool)

    return apart.where(enough("shingles"))


def group_texts(
    df: DataFrame, shingle_words: int, threshold: int, text: str, key: str, save: Save
) -> tuple[DataFrame, DataFrame]:
    """Rows as (doc, n_shingles, node), and every node's group.

    A group is (node, component_id, keeper): the smallest id in the node's component, and
    whether a text of this node has it.
    """
    rows = save(signatures(df, shingle_words, text=text, carry=[key]), "signatures")
    nodes = save(
        rows.where("node is not null")
        .groupBy("node")
        .agg(
            F.min(f"doc.`{key}`").alias("first_id"),
            F.first("bands").alias("bands"),
            F.first("bits").alias("bits"),
        ),
        "nodes",
    )
    members = nodes.select("node", "bits", F.explode("bands").alias("band"))
    first = F.min(F.struct(F.xxhash64("node", "band").alias("order"), "node", "bits"))
    shared = members.groupBy("band").agg(F.count("*").alias("n"), first.alias("first"))
    members = save(members.join(shared.where("n > 1"), "band").drop("n"), "members")
    sets = shingle_sets(members.select("node").distinct(), df, shingle_words, text, save)

    # one comparison for each node: the most similar among the first nodes of its band keys
    nearest = most_similar(
        members.select(
            F.col("node").alias("a"),
            F.col("first.node").alias("b"),
            similarity("bits", "first.bits").alias("similar"),
        )
    )
    linked = components(confirmed(nearest, sets, threshold), save)
    placed = (
        members.select("band", "node", "bits")
        .join(linked, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )

    # Components that lie apart under one key grow together through members of the largest.
    # All links found are kept as pairs of the components of that time.
    found = None
    turn = 0
    while True:
        turn += 1
        apart = save(still_apart(placed, turn), "apart")
        outside = apart.where("component != largest")
        pairs = most_similar(
            outside.select(
                F.col("node").alias("a"),
                F.col("leader.node").alias("b"),
                similarity("bits", "leader.bits").alias("similar"),
            )
        )
        own = apart.select("node", "component").distinct()
        links = save(
            confirmed(pairs, sets, threshold)
            .join(own.select(F.col("node").alias("a"), F.col("component").alias("x")), "a")
            .join(own.select(F.col("node").alias("b"), F.col("component").alias("y")), "b")
            .select(F.col("x").alias("a"), F.col("y").alias("b"))
            .distinct(),
            "component-links",
        )
        found = links if found is None else found.unionByName(links)
        n_links, n_outside = links.count(), outside.select("component").distinct().count()
        columns = ["band", "node", "bits", "component"]
        placed = relabelled(apart.select(*columns), links, save) if n_links else apart.select(*columns)
        if n_links < LEAST_JOINED * n_outside or not n_links:
            break

    # The rest: all nodes in question come together under the largest component of the key,
    # and those outside it are compared with the others.
    apart = save(
        still_apart(placed, 0)
        .select("largest", "component", "node", "bits")
        .distinct()
        .join(sets, "node"),
        "apart",
    )
    left, right = may_have_partner(apart, threshold).alias("l"), apart.alias("r")
    once = (F.col("r.component") == F.col("r.largest")) | (F.col("l.node") < F.col("r.node"))
    more = (
        left.where("component != largest")
        .join(
            right,
            (F.col("l.largest") == F.col("r.largest"))
            & (F.col("l.component") != F.col("r.component"))
            & once
            & (similarity("l.bits", "r.bits") >= MIN_SIMILAR)
            & similar_enough("l.shingles", "r.shingles", threshold),
        )
        .select(F.col("l.component").alias("a"), F.col("r.component").alias("b"))
        .distinct()
    )
    groups = relabelled(
        nodes.select("node", "first_id")
        .join(linked, "node", "left")
        .withColumn("component", F.coalesce("component", "node")),
        found.unionByName(more),
        save,
    )
    order = F.struct(F.col("first_id").isNull(), "first_id", "node")
    names = groups.groupBy("component").agg(
        F.min("first_id").alias("component_id"), F.min_by("node", order).alias("keeper")
    )
    return rows, groups.join(names, "component").select(
        "node", "component_id", (F.col("node") == F.col("keeper")).alias("keeper")
    )


def near_duplicates(
    df: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: int = 80,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Key, `n_shingles`, `component_id` and `kept` of each row; `threshold` is in percent."""
    own = F.col(f"doc.`{key}`")
    component = F.when(F.col("node").isNull(), own).otherwise(F.col("component_id"))
    with Scratch(df.sparkSession, "near-duplicates") as scratch:
        rows, groups = group_texts(df, shingle_words, threshold, text, key, scratch.save)
        found = rows.join(groups, "node", "left").select(
            own.alias(key),
            "n_shingles",
            component.alias("component_id"),
            component.eqNullSafe(own).alias("kept"),
        )
        return saved(found, "near-duplicates")


def without_near_duplicates(
    df: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: int = 80,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """The rows of the input with one row of each component: that with the smallest id.

    Texts without a word all stay.
    """
    with Scratch(df.sparkSession, "near-duplicates") as scratch:
        _, groups = group_texts(df, shingle_words, threshold, text, key, scratch.save)
        keepers = saved(groups.where("keeper").select("node"), "kept-texts")

    def compute(texts):
        return {"node": [set_id(shingle_set(word_hashes(t), shingle_words)) for t in texts]}

    named = map_texts(df, [("node", "binary")], compute, text=text)
    own = F.col(f"doc.`{key}`")
    one = (
        named.where("node is not null")
        .groupBy("node")
        .agg(F.min_by("doc", F.struct(own.isNull(), own)).alias("doc"))
        .join(keepers, "node", "left_semi")
    )
    return one.select("doc.*").unionByName(named.where("node is null").select("doc.*"))
