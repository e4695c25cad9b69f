"""Near-duplicates against all pairs compared one by one."""

import random

import pytest

from pitwall.llm.near_duplicates import near_duplicates, without_near_duplicates
from rows import ODD, documents, prose


def copies(text, n, seed, share):
    """The text with a share of its words replaced, n times."""
    draw = random.Random(seed)
    for _ in range(n):
        words = text.split()
        for at in draw.sample(range(len(words)), int(share * len(words))):
            words[at] = f"w{draw.random():.6f}"
        yield " ".join(words)


def plain(texts, size, threshold=80):
    """The smallest reachable id of each text, from all pairs."""
    sets = []
    for text in texts:
        words = (text or "").translate({c: c + 32 for c in range(65, 91)}).split()
        k = min(size, len(words))
        sets.append({tuple(words[i : i + k]) for i in range(len(words) - k + 1)} if words else set())
    group = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return group


@pytest.mark.parametrize("size", [2, 5])
def test_components_match_all_pairs(spark, size):
    base = prose(5, 150)
    texts = [*ODD, base, *copies(base, 12, 1, 0.05), *copies(base, 6, 2, 0.02), base.upper()]
    texts += [prose(i, 80) for i in range(20, 40)]
    found = near_duplicates(documents(spark, texts, node="clash"), shingle_words=size).collect()
    expected = plain(texts, size)
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(expected))
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert next(r.n_shingles for r in found if r.doc_id == 3) == 1


def test_one_row_of_each_group_stays(spark):
    base = prose(5, 150)
    docs = documents(spark, [None, "", base, *copies(base, 3, 1, 0.01), base], node="clash")
    docs = docs.unionByName(docs.where("doc_id = 2")).unionByName(
        docs.where("doc_id = 2").selectExpr("cast(null as long) doc_id", "text", "node")
    )
    left = without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [0, 1, 2]


def test_empty_table(spark):
    docs = documents(spark, ["x"]).limit(0)
    assert near_duplicates(docs).collect() == [] == without_near_duplicates(docs).collect()
