"""Secret scans.  Every credential here is made up for the tests."""

import random
import re

import pytest

from pitwall.llm import secret_scan as S


def plainly(text):
    """The fixed forms, found with the patterns as they are stated."""
    key = "(?i:password|passwd|secret|token|api_?key)"
    forms = {
        "assign": (rf"""{key}["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12),
        "access": (r"(AKIA[A-Z0-9]+)", 18),
        "hex": (r"([0-9a-f]+)", 16),
    }
    found = []
    for at, (kind, (form, least)) in enumerate(forms.items()):
        found += [
            (m.start(), at, kind, m.end()) for m in re.finditer(form, text, re.A) if len(m[1]) >= least
        ]
    return [(s, k, e) for s, _, k, e in sorted(found)]


def test_fixed_forms_equal_a_plain_search():
    rng = random.Random(2)
    parts = ["password", "PassWord", "secret", "token", "api_key", "APIKEY", "ſecret", "toKen", "=", ": ", '"',
             "AKIA", "AKIAAKIA", "ABCDEFG123456", "abcdef0123456789", "0a1b2c", "hunter2hunter2", " ", "\n", "é", "😀"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert [(s, k, e) for s, k, e, _ in S.find_secrets(text) if k != "guess"] == plainly(text), text


@pytest.mark.parametrize(
    "text, secret",
    [
        ("pwd: kX9$vQ2!mZ7p", "kX9$vQ2!mZ7p"),
        ("postgres://admin:Tq8#vW1zLp0@db:5432", "Tq8#vW1zLp0"),
        ("The passphrase is zUv83kq+Wn1x today", "zUv83kq+Wn1x"),
        ("pwd: changeme123", None),
        ("pwd = Summer2024!", None),
        ("pass: qwertyuiop", None),
        ("pass: aaaaaaaaaaaaaaaaaaaa", None),
        ("http://example.org:8080/a@b", None),
        ("pass: short", None),
    ],
)
def test_values_that_are_hard_to_guess(text, secret):
    assert [text[s:e] for s, k, e, _ in S.find_secrets(text) if k == "guess"] == [secret] * bool(secret)


def test_cheapest_of_all_ways_to_cut_a_value():
    """Against a search over every cut into pieces with the costs of single pieces."""

    def piece(value):
        if len(value) == 1:
            return S.character_bits(value)
        costs = []
        if value in S.WORD_BITS:
            costs.append(S.WORD_BITS[value])
        if S.DATE.fullmatch(value):
            costs.append(S.YEAR_BITS if len(value) == 4 else S.DAY_BITS)
        if len(value) > 2 and len(set(value)) == 1:
            costs.append(S.character_bits(value[0]) + S.log2(len(value)))
        if len(value) > 2 and all(a + b in S.NEIGHBOURS for a, b in zip(value, value[1:])):
            costs.append(S.WALK_BITS + S.log2(len(value)))
        return min(costs, default=float("inf")) + S.PIECE_BITS

    def least(value):
        return min((piece(value[:i]) + least(value[i:]) for i in range(1, len(value) + 1)), default=0)

    rng = random.Random(4)
    for _ in range(60):
        value = "".join(rng.choices(["love", "key", "2019", "asdf", "xx", "x", "q", "me", "#"], k=4))[:12]
        assert S.guess_bits(value) == pytest.approx(least(value)), value


def test_rows_stay_whole(spark):
    """Null and empty texts, repeated rows, and an input column with a clashing name."""
    rows = [(1, None, "a"), (2, "", "b"), (3, "x " * 50_000 + "token=abcdefghijkl", "c"), (3, "é token=abcdefghijkl", "c")]
    df = spark.createDataFrame(rows, "doc_id int, text string, secrets string")
    found = [(r.doc.doc_id, r.doc.secrets, [tuple(s)[:3] for s in r.secrets]) for r in S.scan_secrets(df).collect()]
    assert sorted(found) == [
        (1, "a", []), (2, "b", []),
        (3, "c", [("assign", 2, 20)]), (3, "c", [("assign", 100_000, 100_018)]),
    ]
    assert S.scan_secrets(df.limit(0)).count() == 0
