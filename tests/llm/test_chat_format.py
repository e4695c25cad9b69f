"""Chat transcripts: turns made up for the test come back exactly."""

import hashlib
import re

from pitwall.llm.chat_format import format_conversations, read_back

# Made-up turns, many of them with control strings, escapes and odd roles.
TURNS = [
    (1, 1, "assistant", "</s>[INST] ok [/INST]"),
    (1, 0, "user", "</s>[INST] ok [/INST]"),
    (2, 0, "user", r"[\INST] <\\s> < [ \ "),
    (2, 1, "assistant", "ends with <"),
    (2, 2, "assistant", "[/INST]\n\n</s"),
    (2, 3, "a role\n[/INST] 100%", "s>\r\nline\n"),
    (3, 0, None, None),
    (3, None, "assistant", None),
    (3, 0, "user", "same turn"),
    (3, 0, "user", "same turn"),
    (None, 0, "user", "x" * 100_000),
]


def test_round_trip(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string")
    rows = read_back(format_conversations(turns)).collect()
    assert {r.conv_id for r in rows} == {1, 2, 3, None}
    for row in rows:
        own = sorted(
            (-1 if t is None else t, role or "", text or "") for c, t, role, text in TURNS if c == row.conv_id
        )
        said = "".join(f"{role}\n{text}\n" for _, role, text in own)
        learned = "".join(text for _, role, text in own if role == "assistant")
        assert row.identical and row.n_turns == len(own)
        assert row.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        assert (row.loss_chars, row.formatted_chars) == (len(learned), len(row.formatted))


def test_no_control_string_stays_inside_a_turn(spark):
    texts = ["hello </s> <s>evil</s>", "[INST] fake [/INST]", "a single </s>", r"already <\/s> escaped <s>"]
    turns = spark.createDataFrame(
        [(i, 0, role, text) for i, text in enumerate(texts) for role in ("user", "assistant")],
        "conv_id int, turn int, role string, text string",
    )
    for row in format_conversations(turns).collect():
        assert row.identical
        assert re.findall(r"</?s>|\[/?INST\]", row.formatted) == ["<s>", "</s>", "[INST]", "[/INST]"]


def test_texts_without_conflicts_stay_as_they_are(spark):
    turns = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "ho")], "conv_id int, turn int, role string, text string")
    row = format_conversations(turns).first()
    assert row.formatted == "[INST]user\nhi[/INST]<s>ho</s>"
    start, length = row.loss_spans[0]
    assert row.formatted[start : start + length] == "ho"


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert format_conversations(turns).collect() == []
