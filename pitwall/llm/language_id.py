"""Language identification with character language models.

One interpolated Kneser-Ney trigram model per language is counted over all labelled texts.
A text gets the language with the lowest cross-entropy per character.

* Letters are lower-cased and every run of other characters is one space.
* Every n-gram keeps its own probability, so the models grow with the corpus.  Up to
  SHARED_ENTRIES n-grams are broadcast as arrays in ascending order.  Of larger models only the
  frequent trigrams are, and the texts' other trigrams are joined to the stored models.
* A text whose cross-entropy lies above what nearly all labelled texts of that language
  reach is rejected (`accepted` is false); its best language is still reported.

Null texts and texts without a letter give `und`, score 0, and are not accepted.  Equal
cross-entropies go to the first language in alphabetical order.  Without any labelled text
every document is `und`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pitwall.llm.components import saved
from pitwall.llm.texts import code_blocks, map_texts

UNKNOWN = "und"
DISCOUNT = 0.75
# N-grams of all languages together that every task may hold in memory.
SHARED_ENTRIES = 4_000_000
SPACE = 32
# Share of the labelled texts of a language that may exceed its rejection limit, and the
# factor by which the limit exceeds that quantile.
REJECTED_SHARE, SLACK = 0.001, 1.3
# Evidence of at most this many characters enters the confidence of a decision.
CONFIDENT_CHARS = 50

_letters: np.ndarray | None = None


def is_letter(codes: np.ndarray) -> np.ndarray:
    """Whether each code point is a letter."""
    global _letters
    if _letters is None:
        _letters = np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool, 0x110000)
    return _letters[codes]


def grams(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of (trigram, text number, occurrences), in ascending order of trigram.

    A trigram packs three UTF-16 units, so a letter above U+FFFF counts as two characters.
    """
    padded = (f"  {t.lower()} " if t else None for t in texts)
    for codes, rows in code_blocks(padded, overlap=2):
        letter = is_letter(codes)
        starts = np.r_[True, rows[1:] != rows[:-1]]
        # keep letters, the first of each run of other characters, and the two leading spaces
        first = starts | np.r_[False, starts[:-1]] | np.r_[True, letter[:-1]]
        keep = letter | first
        folded = np.where(letter, codes, SPACE)[keep].astype(np.int64)
        rows = rows[keep]
        wide = folded > 0xFFFF
        if wide.any():
            at = np.repeat(np.arange(folded.size), 1 + wide)
            second = np.r_[False, at[1:] == at[:-1]]
            pair = np.where(second, folded[at] & 0x3FF | 0xDC00, (folded[at] >> 10) + 0xD7C0)
            folded, rows = np.where(wide[at], pair, folded[at]), rows[at]
        low = int(rows[0]) if rows.size else 0
        same = rows[2:] == rows[:-2]
        packed = (folded[:-2] << 32 | folded[1:-1] << 16 | folded[2:])[same]
        keys = np.sort(packed << 15 | (rows[2:][same] - low) & 0x7FFF)
        if not keys.size:
            continue
        ends = np.flatnonzero(np.r_[keys[1:] != keys[:-1], True])
        yield keys[ends] >> 15, (keys[ends] & 0x7FFF) + low, np.diff(np.r_[-1, ends])


def count_grams(labelled: DataFrame, *, text: str = "text", lang: str = "lang") -> DataFrame:
    """(lang, gram, n) over all texts with a language."""
    source = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(lang).cast("string").alias("lang"), F.col(text).cast("string").alias("text")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, number = np.unique(
                np.array(batch.column(0).to_pylist(), object), return_inverse=True
            )
            found = [(g, number[r], n) for g, r, n in grams(batch.column(1).to_pylist())]
            if not found:
                continue
            gram, label, n = (np.concatenate(x) for x in zip(*found))
            order = np.lexsort((gram, label))
            gram, label = gram[order], label[order]
            new = np.flatnonzero(np.r_[True, (gram[1:] != gram[:-1]) | (label[1:] != label[:-1])])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(names[label[new]], pa.string()),
                    pa.array(gram[new]),
                    pa.array(np.add.reduceat(n[order], new)),
                ],
                names=["lang", "gram", "n"],
            )

    counted = source.mapInArrow(run, "lang string, gram long, n long")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def probabilities(counts: DataFrame) -> DataFrame:
    """(lang, size, gram, p, backoff): interpolated Kneser-Ney over counted trigrams.

    `p` is the probability of the last character after the others, and `backoff` the weight
    of the shorter model after this n-gram; either is null where an n-gram is seen only in
    the other part.  Size 0 holds the probability of a character never seen.
    """

    def level(seen: DataFrame, context, tail, shorter: DataFrame | None):
        """Probabilities of the n-grams of one size, and the weights of their contexts."""
        seen = seen.withColumns({"context": context, "tail": tail})
        weights = seen.groupBy("lang", "context").agg(
            F.sum("n").alias("total"),
            (F.lit(DISCOUNT) * F.count("*") / F.sum("n")).alias("backoff"),
            (1 / (F.count("*") + 1)).alias("uniform"),
        )
        seen = seen.join(weights, ["lang", "context"])
        if shorter is None:
            below = F.col("uniform")
        else:
            seen = seen.join(
                shorter.select("lang", F.col("gram").alias("tail"), F.col("p").alias("below")),
                ["lang", "tail"],
            )
            below = F.col("below")
        p = (F.col("n") - DISCOUNT) / F.col("total") + F.col("backoff") * below
        return seen.select("lang", "gram", p.alias("p")), weights

    def low(bits: int):
        return F.col("gram").bitwiseAND(F.lit((1 << bits) - 1))

    def preceding(seen: DataFrame, bits: int) -> DataFrame:
        """How many different characters precede each shorter n-gram."""
        return seen.groupBy("lang", low(bits).alias("gram")).agg(F.count("*").alias("n"))

    twos = preceding(counts, 32)
    ones = preceding(twos, 16)
    p1, after0 = level(ones, F.lit(0).cast("long"), F.lit(0), None)
    p2, after1 = level(twos, F.shiftright("gram", 16), low(16), p1)
    p3, after2 = level(counts, F.shiftright("gram", 16), low(32), p2)

    def entries(size: int, p: DataFrame, after: DataFrame) -> DataFrame:
        after = after.select("lang", F.col("context").alias("gram"), "backoff")
        both = p.join(after, ["lang", "gram"], "full_outer")
        return both.select("lang", F.lit(size).alias("size"), "gram", "p", "backoff")

    none = F.lit(None).cast("double").alias("backoff")
    unseen = (F.col("backoff") * F.col("uniform")).alias("p")
    return (
        after0.select("lang", F.lit(0).alias("size"), F.lit(0).alias("gram"), unseen, none)
        .unionByName(entries(1, p1, after1))
        .unionByName(entries(2, p2, after2))
        .unionByName(p3.select("lang", F.lit(3).alias("size"), "gram", "p", none))
    )


@dataclass
class LanguageModels:
    """Log probabilities and back-offs of the n-grams of each language.

    `tables` holds, per language and n-gram size, the n-grams in ascending order with both.
    Models too large for that are in `stored`, as `probabilities` gives them, and `frequent` holds
    the frequent trigrams in ascending order with one column of log probabilities per language.
    """

    languages: list[str]
    tables: list[list[tuple[np.ndarray, np.ndarray, np.ndarray]]]
    limits: dict[str, float] = field(default_factory=dict)
    stored: DataFrame | None = None
    frequent: tuple[np.ndarray, np.ndarray] | None = None

    def log_p(self, gram: np.ndarray) -> np.ndarray:
        """Log probability of each trigram's last character, one column per language.

        NaN for the trigrams that have to be looked up in the stored models.
        """
        if self.frequent is not None:
            at, found = position(self.frequent[0], gram)
            out = np.full((gram.size, len(self.languages)), np.nan)
            out[found] = self.frequent[1][at[found]]
            return out
        out = np.zeros((gram.size, len(self.languages)))
        for column, sizes in enumerate(self.tables):
            total, open_ = np.zeros(gram.size), np.ones(gram.size, bool)
            for size in (3, 2, 1):
                p, _ = look_up(sizes[size], gram & (1 << 16 * size) - 1)
                hit = open_ & ~np.isnan(p)
                total[hit] += p[hit]
                open_ &= ~hit
                if size > 1:
                    _, backoff = look_up(sizes[size - 1], (gram >> 16) & (1 << 16 * (size - 1)) - 1)
                    total[open_] += np.nan_to_num(backoff[open_])
            out[:, column] = total + np.where(open_, sizes[0][1][0], 0.0)
        return out

    def decide(self, total: np.ndarray, n: np.ndarray) -> dict[str, object]:
        """Result columns from each text's log probabilities and number of characters."""
        names = np.array([*self.languages, UNKNOWN], object)
        known = n > 0
        entropy = -total / np.maximum(n, 1)[:, None]
        best = np.full(n.size, len(self.languages))
        lowest, score = np.full(n.size, np.nan), np.zeros(n.size)
        if known.any():
            best[known] = entropy[known].argmin(axis=1)
            lowest[known] = entropy[known].min(axis=1)
            ahead = (entropy[known] - lowest[known, None]) * np.minimum(n, CONFIDENT_CHARS)[known, None]
            score[known] = 1 / np.exp(-ahead).sum(axis=1)
        limit = np.array([*(self.limits.get(x, np.inf) for x in self.languages), -np.inf])
        return {
            "lang_pred": names[best],
            "score": score,
            "cross_entropy": [None if np.isnan(x) else x for x in lowest],
            "accepted": np.nan_to_num(lowest, nan=np.inf) <= limit[best],
        }


def position(known: np.ndarray, gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary search: place of each n-gram, and whether it is there."""
    if not known.size:
        return np.zeros(gram.size, int), np.zeros(gram.size, bool)
    at = np.minimum(np.searchsorted(known, gram), known.size - 1)
    return at, known[at] == gram


def look_up(table, gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log probability and log back-off of each n-gram, NaN where there is none."""
    known, logp, backoff = table
    if not known.size:
        return np.full(gram.size, np.nan), np.full(gram.size, np.nan)
    at, found = position(known, gram)
    return np.where(found, logp[at], np.nan), np.where(found, backoff[at], np.nan)


def stored_log_p(wanted: DataFrame, stored: DataFrame, languages: list[str]) -> DataFrame:
    """(gram, log_p): what `LanguageModels.log_p` gives, by joins to the stored models."""
    gram = F.col("gram")

    def part(skipped: int, size: int):
        """The n-gram of one size that ends `skipped` characters before the trigram's end."""
        return F.shiftright(gram, 16 * skipped).bitwiseAND(F.lit((1 << 16 * size) - 1))

    out = wanted
    for name, value, size, key in (
        ("p3", "p", 3, gram),
        ("after2", "backoff", 2, part(1, 2)),
        ("p2", "p", 2, part(0, 2)),
        ("after1", "backoff", 1, part(1, 1)),
        ("p1", "p", 1, part(0, 1)),
    ):
        side = (
            stored.where((F.col("size") == size) & F.col(value).isNotNull())
            .groupBy(gram.alias("key"))
            .agg(F.map_from_entries(F.collect_list(F.struct("lang", F.log(value)))).alias(name))
        )
        # single characters: at most 2^16 rows
        side = F.broadcast(side) if size == 1 else side
        out = out.withColumn("key", key).join(side, "key", "left").drop("key")
    unseen = {r.lang: r.p for r in stored.where("size = 0").select("lang", F.log("p").alias("p")).collect()}

    def log_p(lang: str):
        one = F.coalesce(F.col("p1")[lang], F.lit(unseen[lang]))
        two = F.coalesce(F.col("p2")[lang], F.coalesce(F.col("after1")[lang], F.lit(0.0)) + one)
        return F.coalesce(F.col("p3")[lang], F.coalesce(F.col("after2")[lang], F.lit(0.0)) + two)

    return out.select("gram", F.array(*map(log_p, languages)).alias("log_p"))


def train(
    labelled: DataFrame,
    *,
    text: str = "text",
    lang: str = "lang",
    shared_entries: int = SHARED_ENTRIES,
) -> LanguageModels:
    """Models of all languages in `lang`, with their rejection limits."""
    counts = saved(count_grams(labelled, text=text, lang=lang), "grams")
    stored = saved(probabilities(counts), "models")
    languages = sorted(r.lang for r in stored.where("size = 0").select("lang").collect())
    if stored.count() <= shared_entries:
        entries = (
            stored.select("lang", "size", "gram", F.log("p").alias("logp"), F.log("backoff").alias("backoff"))
            .toPandas()
            .sort_values(["lang", "size", "gram"])
        )
        tables = []
        for name in languages:
            own = entries[entries["lang"] == name]
            sizes = [own[own["size"] == size] for size in range(4)]
            tables.append([tuple(t[c].to_numpy() for c in ("gram", "logp", "backoff")) for t in sizes])
        models = LanguageModels(languages, tables)
    else:
        # at most `most` trigrams can each make up one part in `most` of all occurrences
        most = max(shared_entries // len(languages), 1)
        least = counts.agg(F.sum("n")).first()[0] / most
        often = counts.groupBy("gram").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        found = stored_log_p(often.select("gram"), stored, languages)
        columns = [F.col("log_p")[i].alias(f"p{i}") for i in range(len(languages))]
        found = found.select("gram", *columns).toPandas().sort_values("gram")
        frequent = found["gram"].to_numpy(), found.drop(columns="gram").to_numpy()
        models = LanguageModels(languages, [], stored=stored, frequent=frequent)
    if languages:
        reached = (
            identify(labelled, models, text=text, carry=[lang])
            .where(F.col("lang_pred") == F.col(f"doc.`{lang}`"))
            .groupBy("lang_pred")
            .agg(F.percentile_approx("cross_entropy", 1 - REJECTED_SHARE, 10000).alias("reached"))
        )
        models.limits = {row.lang_pred: SLACK * row.reached for row in reached.collect()}
    return models


def identify(
    df: DataFrame,
    models: LanguageModels,
    *,
    text: str = "text",
    carry: Iterable[str] | None = None,
) -> DataFrame:
    """Language of each whole text: `lang_pred`, `score`, `cross_entropy`, `accepted`."""
    shared = df.sparkSession.sparkContext.broadcast(replace(models, stored=None))
    in_memory = models.stored is None

    def compute(texts):
        models = shared.value
        total, n = np.zeros((len(texts), len(models.languages))), np.zeros(len(texts))
        rare = [[] for _ in texts]
        for gram, row, times in grams(texts if models.languages else []):
            new = np.r_[True, gram[1:] != gram[:-1]]
            log_p = models.log_p(gram[new])[np.cumsum(new) - 1]
            n += np.bincount(row, times, len(texts))
            if not in_memory:
                missing = np.isnan(log_p[:, 0])
                for r, g, t in zip(*(x[missing].tolist() for x in (row, gram, times))):
                    rare[r].append({"gram": g, "times": t})
                log_p[missing] = 0
            for column in range(len(models.languages)):
                total[:, column] += np.bincount(row, times * log_p[:, column], len(texts))
        n[[not (t and any(map(str.isalpha, t))) for t in texts]] = 0
        return models.decide(total, n) if in_memory else {"total": list(total), "n": n, "rare": rare}

    fields = [("lang_pred", "string"), ("score", "double"), ("cross_entropy", "double"), ("accepted", "boolean")]
    if in_memory:
        return map_texts(df, fields, compute, text=text, carry=carry)

    partial = [("total", "array<double>"), ("n", "double"), ("rare", "array<struct<gram:long,times:long>>")]
    texts = map_texts(df, partial, compute, text=text, carry=carry)
    texts = saved(texts.withColumn("row", F.monotonically_increasing_id()), "languages")
    rare = texts.select("row", F.inline("rare"))
    log_p = stored_log_p(rare.select("gram").distinct(), models.stored, models.languages)
    sums = [F.sum(F.col("times") * F.col("log_p")[i]) for i in range(len(models.languages))]
    rest = rare.join(log_p, "gram").groupBy("row").agg(F.array(*sums).alias("rest"))
    total = F.when(F.col("rest").isNull(), F.col("total")).otherwise(
        F.zip_with("total", "rest", lambda a, b: a + b)
    )

    def decide(total: pd.Series, n: pd.Series) -> pd.DataFrame:
        models = shared.value
        sums = np.array(total.tolist(), float).reshape(len(n), len(models.languages))
        return pd.DataFrame(models.decide(sums, n.to_numpy()))

    decided = F.pandas_udf(decide, ", ".join(f"{name} {kind}" for name, kind in fields))
    return (
        texts.join(rest, "row", "left")
        .select("doc", decided(total, "n").alias("found"))
        .select("doc", "found.*")
    )
