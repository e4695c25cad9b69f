"""Secrets in texts: fixed patterns, and values next to credential words that are hard to guess.

Three kinds are found by their form alone, each from left to right without overlaps; too short
ones are dropped:

* `assign`: a credential word, `=` or `:`, and a value of 12 or more characters;
* `access`: `AKIA` and capital letters or digits, 18 characters or more in all;
* `hex`: 16 or more of the characters 0-9 and a-f.

The fourth kind, `guess`, covers more credential words, passwords in addresses of servers, and any
characters besides white space and quotes.  Whether such a value is a secret is decided by what it
costs to guess it: the cheapest way to put it together from words, dates, repeats, keyboard walks
and single characters, in bits.  `changeme123` or `your_password` cost little and are left alone.

Spans are code points of the whole text, the end exclusive.  Those of the first three kinds cover
the whole match, those of the fourth the value.  A value inside a match of another kind is not
reported again.  Null texts count as empty; texts without a secret have an empty list.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from math import log2

from pyspark.sql import DataFrame

from pitwall.llm.texts import map_texts

KINDS = ("assign", "access", "hex", "guess")
LEAST = {"assign": 12, "access": 18, "hex": 16}
FORMS = {
    "assign": re.compile(
        r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.ASCII | re.IGNORECASE,
    ),
    "access": re.compile(r"(AKIA[A-Z0-9]+)"),
    # shorter runs would be dropped, so the search passes over them
    "hex": re.compile(r"([0-9a-f]{16,})"),
}
# Values in the context of a credential, besides those of `assign`.
CONTEXTS = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|api[_-]?key|auth(?:orization)?|bearer)"""
    r"""(?:["']?\x20*(?:=>|:=|[:=])\x20*["']?|\x20+is\x20+)(?P<value>[^\s"'<>,;]+)"""
    r"""|://[^\s:/@]+:(?P<login>[^\s:/@]+)@""",
    re.ASCII | re.IGNORECASE,
)
# Each match of `assign` or of the contexts holds one of these, in either case.
HINTS = ("pass", "pwd", "secret", "token", "credential", "api", "auth", "bearer", "://")
SECRET_BITS = 40.0
SHORTEST = 8

# Words that people put into passwords and examples, the most frequent first.
WORDS = """
password pass secret token key admin user test example your my the change changeme love welcome
login hello monkey dragon master letmein sunshine princess football baseball shadow superman
michael jordan hunter summer winter spring autumn monday friday january june july august
december root default guest demo sample dummy placeholder value string none null true false
here this that is and for not with api access private public client server host local
localhost database data base mysql postgres oracle redis mongo system service account manager
office company computer internet google apple orange banana cookie flower freedom whatever
trust money family angel baby tiger eagle star wars pokemon batman matrix ninja soccer hockey
black white green blue red silver golden happy lucky magic power super cool new old first last
one two three four five six seven eight nine ten zero in of to at on it me we you he she
""".split()
LONGEST = max(map(len, WORDS))
WORD_BITS = {word: log2(rank + 1) + 1 for rank, word in reversed(list(enumerate(WORDS, 1)))}
# Digits and signs that stand for letters.
LEET = str.maketrans("013457@$!", "oleastasi")

DATE = re.compile(
    r"(?:19|20)\d\d(?:([-/.]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01]))?"
    r"|(?:0[1-9]|[12]\d|3[01])([-/.]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d"
)
YEAR_BITS, DAY_BITS = log2(120), log2(120 * 366)

ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz")
NEIGHBOURS = {a + b for row in ROWS for a, b in zip(row, row[1:])}
NEIGHBOURS |= {pair[::-1] for pair in NEIGHBOURS}
# keys below each other, as in `1qaz`
NEIGHBOURS |= {a + b for up, down in zip(ROWS, ROWS[1:4]) for a, b in zip(up, down)}
WALK_BITS = log2(47)
# Starting another piece: how the pieces are put together must be guessed as well.
PIECE_BITS = 1.0


def character_bits(character: str) -> float:
    """Bits of one character that is tried by brute force."""
    if character.isdigit():
        return log2(10)
    return log2(26) if character.isascii() and character.isalpha() else log2(33)


def runs(value: str) -> tuple[list[int], list[int]]:
    """For every end, where the repeat and the keyboard walk up to it begin."""
    low = value.lower()
    repeat, walk = [0] * len(value), [0] * len(value)
    for i in range(1, len(value)):
        repeat[i] = repeat[i - 1] if value[i] == value[i - 1] else i
        walk[i] = walk[i - 1] if low[i - 1 : i + 1] in NEIGHBOURS else i
    return repeat, walk


def guess_bits(value: str) -> float:
    """Bits needed to guess a value: the cheapest way to put it together from known pieces."""
    plain = value.lower()
    if len(plain) != len(value):  # letters whose lower case is longer
        plain = value
    letters = plain.translate(LEET)
    repeat, walk = runs(value)
    dates = {}
    for start in range(len(value)):
        if found := DATE.match(value, start):
            dates.setdefault(found.end(), []).append(
                (start, YEAR_BITS if found.end() - start == 4 else DAY_BITS)
            )
            if found.end() - start > 4 and value[start : start + 2] in ("19", "20"):
                dates.setdefault(start + 4, []).append((start, YEAR_BITS))
    cost = [0.0]
    for end in range(1, len(value) + 1):
        cheapest = cost[-1] + character_bits(value[end - 1])
        for start in range(max(0, end - LONGEST), end - 1):
            bits = WORD_BITS.get(plain[start:end])
            if bits is None and (bits := WORD_BITS.get(letters[start:end])) is not None:
                bits += 1
            if bits is not None:
                capitals = 0 if value[start:end] == plain[start:end] else 1
                cheapest = min(cheapest, cost[start] + bits + capitals + PIECE_BITS)
        for start, bits in dates.get(end, ()):
            cheapest = min(cheapest, cost[start] + bits + PIECE_BITS)
        # The longest run is the cheapest: costs never fall along a value.
        for start, first in (
            (repeat[end - 1], character_bits(value[end - 1])), (walk[end - 1], WALK_BITS)
        ):
            if end - start >= 3:
                cheapest = min(cheapest, cost[start] + first + log2(end - start) + PIECE_BITS)
        cost.append(cheapest)
    return cost[-1]


def find_secrets(text: str) -> list[tuple[int, str, int, float | None]]:
    """(start, kind, end, bits) of each secret of a text, by start and kind."""
    found = []
    low = text.lower()
    hinted = any(hint in low for hint in HINTS)
    for kind, form in FORMS.items():
        for match in form.finditer(text) if hinted or kind != "assign" else ():
            if len(match[1]) >= LEAST[kind]:
                found.append((match.start(), kind, match.end(), None))
    known = sorted((start, end) for start, _, end, _ in found)
    at, reach = 0, 0
    for match in CONTEXTS.finditer(text) if hinted else ():
        start, end = match.span("value" if match["value"] else "login")
        while at < len(known) and known[at][0] < end:
            reach = max(reach, known[at][1])
            at += 1
        if end - start >= SHORTEST and reach <= start:
            if (bits := guess_bits(text[start:end])) >= SECRET_BITS:
                found.append((start, "guess", end, bits))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[1])))


def scan_secrets(
    df: DataFrame, *, text: str = "text", carry: Iterable[str] | None = None
) -> DataFrame:
    """The input row (`doc`) and its `secrets`: kind, start, end and, for `guess`, the bits."""

    def compute(texts: list[str | None]) -> dict[str, list]:
        return {
            "secrets": [
                [{"kind": k, "start": s, "end": e, "bits": b} for s, k, e, b in find_secrets(t or "")]
                for t in texts
            ]
        }

    fields = [("secrets", "array<struct<kind: string, start: long, end: long, bits: double>>")]
    return map_texts(df, fields, compute, text=text, carry=carry)
