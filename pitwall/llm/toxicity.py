"""Toxicity by a weighted grammar of clauses.

Words are mapped to classes: insult, threat, target, negation, report.  Three finite-state
transducers read the classes of a clause one after the other and are composed into one:

* `REPORT` marks insults and threats after a verb of saying as reported speech,
* `NEGATION` marks those within a few words of a negation as negated,
* `TARGET` marks the others as aimed once the clause has a target on either side.

Insults that no list holds are learned: words that occur almost only in texts labelled toxic,
and there in many different places, so that copies of one text teach nothing.

What comes out of the transducers are the patterns a clause matches.  A text is scored by which patterns it
holds: the weights start from PRIOR and are fitted to labels by logistic regression over the
counts of each combination of patterns, of which there are at most 256.

Null and empty texts match nothing and get the score of a text without any pattern.  Rows
without a label do not take part in the fit; without any label the prior weights hold.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from pitwall.llm.components import saved
from pitwall.llm.texts import map_texts

INSULTS = """
idiot idiots stupid moron morons clown clowns loser losers scum trash garbage worthless
pathetic disgusting dumb imbecile fool fools jerk creep vermin filth filthy coward cowards
brainless useless ugly freak freaks pig pigs rat rats parasite parasites lowlife
idiota imbécil estúpido estúpida basura payaso escoria asqueroso
imbécile stupide ordure déchet minable crétin bouffon
idiotin dumm dummkopf abschaum versager trottel widerlich
""".split()
THREATS = """
kill murder hurt destroy strangle stab shoot hang burn beat smash crush
matar matarte tuer frapper töten umbringen
""".split()
TARGETS = """
you your you're youre yourself he she him her his they them their these those
tú usted eres ellos tu vous toi ils elles du dich dir ihr euch sie
""".split()
NEGATIONS = "not never no isn't aren't wasn't don't nobody nunca jamais nicht kein keine".split()
REPORTS = """
said says say wrote writes called calls told reported quoted quotes claimed claims
dijo escribió écrit sagte schrieb
""".split()
CLASSES = {
    word: kind
    for kind, words in (
        ("report", REPORTS),
        ("negation", NEGATIONS),
        ("target", TARGETS),
        ("threat", THREATS),
        ("insult", INSULTS),
    )
    for word in words
}

# The patterns of a clause with the weights they have before any label is seen.
PRIOR = {
    "insult": 2.0,
    "insult aimed": 4.0,
    "insult negated": 0.5,
    "insult reported": 0.5,
    "threat": 0.5,
    "threat aimed": 3.0,
    "threat negated": 0.0,
    "threat reported": 0.0,
}
PRIOR_BIAS, PRIOR_STRENGTH = -3.0, 1.0
NEGATION_REACH = 4
# A learned insult has this share of its texts labelled toxic and follows at least so many
# different words there.
LEARNED_SHARE, LEARNED_CONTEXTS = 0.8, 5
# Up to this number, learned insults are sent to every task; beyond it, they are joined.
SHARED_INSULTS = 200_000

WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
CLAUSE = re.compile(r"[.!?;\n]+")


@dataclass
class Transducer:
    """(state, input) -> (state, output); anything else is copied and keeps the state."""

    steps: dict[tuple, tuple] = field(default_factory=dict)
    start: object = 0

    def step(self, state: object, symbol: str) -> tuple:
        return self.steps.get((state, symbol), (state, symbol))

    def then(self, other: Transducer, alphabet: Iterable[str]) -> Transducer:
        """One transducer that does what this one and then the other one do."""
        alphabet, start = list(alphabet), (self.start, other.start)
        steps, waiting, seen = {}, [start], {start}
        while waiting:
            state = waiting.pop()
            for symbol in alphabet:
                mine, between = self.step(state[0], symbol)
                theirs, out = other.step(state[1], between)
                steps[state, symbol] = (mine, theirs), out
                if (mine, theirs) not in seen:
                    seen.add((mine, theirs))
                    waiting.append((mine, theirs))
        return Transducer(steps, start)

    def read(self, symbols: Iterable[str]) -> list[str]:
        state, out = self.start, []
        for symbol in symbols:
            state, written = self.step(state, symbol)
            out.append(written)
        return out


ALPHABET = ("insult", "threat", "target", "negation", "report", "other", "end")
REPORT = Transducer(
    {(0, "report"): (1, "other")}
    | {(1, kind): (1, f"{kind} reported") for kind in ("insult", "threat")}
)
NEGATION = Transducer(
    {(left, "negation"): (NEGATION_REACH, "other") for left in range(NEGATION_REACH + 1)}
    | {
        (left, kind): (left - 1, f"{kind} negated" if kind in ("insult", "threat") else kind)
        for left in range(1, NEGATION_REACH + 1)
        for kind in ("insult", "threat", "target", "other")
    }
)
# States: nothing yet, a target seen, an insult or threat that still waits for its target.
TARGET = Transducer(
    {(state, "target"): ("target", "other") for state in ("none", "target")}
    | {("target", kind): ("target", f"{kind} aimed") for kind in ("insult", "threat")}
    | {
        (state, kind): (kind, state)
        for state in ("none", "insult", "threat")
        for kind in ("insult", "threat")
    }
    | {(kind, "target"): ("target", f"{kind} aimed") for kind in ("insult", "threat")}
    | {(kind, "end"): ("none", kind) for kind in ("insult", "threat")},
    start="none",
)
GRAMMAR = REPORT.then(NEGATION, ALPHABET).then(TARGET, ALPHABET)
PATTERNS = tuple(PRIOR)


def learn_insults(labelled: DataFrame, *, text: str = "text", label: str = "label") -> DataFrame:
    """Further insults (`word`), from rows of (text, label)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, toxic, after = Counter(), Counter(), defaultdict(int)
            for text, is_toxic in zip(*(column.to_pylist() for column in batch.columns)):
                words = WORD.findall((text or "").lower())
                before = dict(zip(words, ["", *words]))
                seen.update(before.keys())
                if is_toxic:
                    toxic.update(before.keys())
                    for word, previous in before.items():
                        after[word] |= 1 << crc32(previous.encode()) % 63
            words = list(seen)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(words, pa.string()),
                    pa.array([seen[w] for w in words], pa.int64()),
                    pa.array([toxic[w] for w in words], pa.int64()),
                    pa.array([after.get(w, 0) for w in words], pa.int64()),
                ],
                names=["word", "n", "hits", "after"],
            )

    rows = labelled.where(F.col(label).isNotNull()).select(text, F.col(label).cast("boolean"))
    found = (
        rows.mapInArrow(run, "word string, n long, hits long, after long")
        .groupBy("word")
        .agg(
            F.sum("n").alias("n"),
            F.sum("hits").alias("hits"),
            F.bit_count(F.bit_or("after")).alias("contexts"),
        )
        .where((F.col("hits") >= LEARNED_SHARE * F.col("n")) & (F.col("contexts") >= LEARNED_CONTEXTS))
    )
    return saved(found.select("word"), "insults")


def words_and_triggers(insults: Iterable[str]) -> tuple[dict[str, str], frozenset[str]]:
    """The class of every listed word, and the words without which no pattern can match."""
    classes = dict.fromkeys(insults, "insult") | CLASSES
    return classes, frozenset(w for w, kind in classes.items() if kind in ("insult", "threat"))


def match(text: str | None, classes: dict[str, str], triggers: frozenset[str]) -> int:
    """The patterns that any clause of a text matches, one bit each."""
    text = (text or "").lower()
    if triggers.isdisjoint(WORD.findall(text)):
        return 0
    found: set[str] = set()
    for clause in CLAUSE.split(text):
        words = WORD.findall(clause)
        if not triggers.isdisjoint(words):
            found.update(GRAMMAR.read([*(classes.get(w, "other") for w in words), "end"]))
    return sum(1 << i for i, pattern in enumerate(PATTERNS) if pattern in found)


def with_own_insults(df: DataFrame, insults: DataFrame, text: str) -> DataFrame:
    """Each row with `_read`: its text and those of its words that are among `insults`."""
    rows = saved(df.withColumn("_row", F.monotonically_increasing_id()), "numbered-texts")

    def words(texts: list[str | None]) -> dict[str, list]:
        return {"words": [sorted(set(WORD.findall((t or "").lower()))) for t in texts]}

    own = (
        map_texts(rows, [("words", "array<string>")], words, text=text, carry=["_row"])
        .select("doc._row", F.explode("words").alias("word"))
        .join(insults, "word", "left_semi")
        .groupBy("_row")
        .agg(F.collect_list("word").alias("_own"))
    )
    read = F.struct(F.col(f"`{text}`").alias("text"), F.col("_own").alias("insults")).alias("_read")
    return rows.join(own, "_row", "left").select(*[F.col(f"`{c}`") for c in df.columns], read)


def patterns(
    df: DataFrame,
    insults: DataFrame | None = None,
    *,
    text: str = "text",
    carry: Iterable[str] | None = None,
) -> DataFrame:
    """Each row with `patterns`, the bit mask of the patterns in its whole text.

    `insults` has words (`word`) that count as insults beside the listed ones.
    """
    fields = [("patterns", "int")]
    if insults is not None and insults.count() > SHARED_INSULTS:

        def compute_own(rows: list[dict]) -> dict[str, list]:
            return {"patterns": [match(r["text"], *words_and_triggers(r["insults"] or [])) for r in rows]}

        read = with_own_insults(df, insults, text)
        return map_texts(read, fields, compute_own, text="_read", carry=carry or df.columns)
    words = [row.word for row in insults.collect()] if insults is not None else []
    shared = df.sparkSession.sparkContext.broadcast(words_and_triggers(words))
    return map_texts(
        df,
        fields,
        lambda texts: {"patterns": [match(t, *shared.value) for t in texts]},
        text=text,
        carry=carry,
    )


def held(masks: np.ndarray) -> np.ndarray:
    """Bit masks as rows of 0 and 1, with a constant."""
    bits = masks[:, None] >> np.arange(len(PATTERNS)) & 1
    return np.column_stack([bits, np.ones(len(masks))]).astype(float)


def fit(labelled: DataFrame, *, label: str = "label") -> np.ndarray:
    """Weights of the patterns and the bias, from rows of (patterns, label)."""
    counts = (
        labelled.where(F.col(label).isNotNull())
        .groupBy("patterns")
        .agg(F.count("*").alias("n"), F.sum(F.col(label).cast("double")).alias("hits"))
        .toPandas()
    )
    prior = np.array([*PRIOR.values(), PRIOR_BIAS])
    x, n, hits = held(counts["patterns"].to_numpy(int)), counts["n"], counts["hits"]
    weights = prior.copy()
    for _ in range(50):  # Newton's method
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (hits - n * p) - PRIOR_STRENGTH * (weights - prior)
        curve = (x.T * (n * p * (1 - p)).to_numpy()) @ x + PRIOR_STRENGTH * np.eye(len(prior))
        change = np.linalg.solve(curve, slope)
        weights = weights + np.clip(change, -2, 2)
        if abs(change).max() < 1e-6:
            break
    return weights


def score(weights: np.ndarray) -> Column:
    """The probability that a row is toxic, from its `patterns`."""
    total = F.lit(float(weights[-1]))
    for i, weight in enumerate(weights[:-1]):
        total = total + F.col("patterns").bitwiseAND(F.lit(1 << i)).cast("boolean").cast("int") * float(weight)
    return 1 / (1 + F.exp(-total))
