"""Chat transcripts as one training text per conversation, checked by reading them back.

The template:

* a turn of the assistant is `<s>text</s>`,
* a turn of anyone else is `[INST]role`, a line break, `text[/INST]`.

Every turn is first rendered as it is and parsed again.  If the parser does not give back the
turn, or its text holds one of the four control strings, the text is escaped: a backslash goes in
after the first character of each control string, before any backslashes that stand there
already.  The parser takes one backslash away.  So between the control strings of two turns there
is never another one, which a tokenizer would take for a mark of its own.  Neither a control
string nor its escaped form can arise across the border of a turn, so the whole transcript
splits into its turns in one way only.  `identical` confirms this for each conversation.

Only built-in functions are used, on one row per conversation.

Turns are ordered by number, then role, then text; repeated rows are turns of their own.  A
null text or role counts as empty, and turns without a number come first.  Roles are written
in URL form, so they may hold anything.  Turns without a conversation id form one conversation.
An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

ASSISTANT = "assistant"
TURN = r"(?s)<s>.*?</s>|\[INST\].*?\[/INST\]"
FIRST, REST = r"([<\[])", r"(/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """The text without any control string."""
    return F.regexp_replace(text, FIRST + r"(\\*)" + REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that was escaped."""
    return F.regexp_replace(text, FIRST + r"\\(\\*)" + REST, "$1$2$3")


def render(role: Column, text: Column) -> Column:
    """One turn between its control strings."""
    return F.when(role == ASSISTANT, F.concat(F.lit("<s>"), text, F.lit("</s>"))).otherwise(
        F.concat(F.lit("[INST]"), F.url_encode(role), F.lit("\n"), text, F.lit("[/INST]"))
    )


def parse(formatted: Column) -> Column:
    """The turns of a formatted text as an array of (role, text)."""

    def turn(piece: Column) -> Column:
        own = piece.startswith("<s>")
        inner = F.regexp_replace(piece, r"^(<s>|\[INST\])|(</s>|\[/INST\])$", "")
        role = F.when(own, ASSISTANT).otherwise(
            F.url_decode(F.substring_index(inner, "\n", 1))
        )
        text = F.when(own, inner).otherwise(F.regexp_replace(inner, r"\A[^\n]*\n", ""))
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    return F.transform(F.regexp_extract_all(formatted, F.lit(TURN), F.lit(0)), turn)


def render_safely(role: Column, text: Column) -> Column:
    """One turn, escaped if it holds a control string or would not be read back as it is."""
    plain = render(role, text)
    same = parse(plain) == F.array(F.struct(role.alias("role"), text.alias("text")))
    return F.when(same & ~F.rlike(text, F.lit(FIRST + REST)), plain).otherwise(render(role, escape(text)))


def loss_spans(formatted: Column) -> Column:
    """Where the assistant's texts stand: an array of (start from 0, length)."""
    pieces = F.regexp_extract_all(formatted, F.lit(TURN), F.lit(0))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add(state: Column, piece: Column) -> Column:
        span = F.struct(
            (state["at"] + 3).alias("start"), (F.length(piece) - 7).alias("length")
        )
        return F.struct(
            (state["at"] + F.length(piece)).alias("at"),
            F.when(piece.startswith("<s>"), F.array_append(state["spans"], span))
            .otherwise(state["spans"])
            .alias("spans"),
        )

    return F.aggregate(pieces, start, add, lambda state: state["spans"])


def format_conversations(
    turns: DataFrame,
    *,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """One row per conversation: its id, `formatted`, `loss_spans` and `identical`.

    `loss_spans` are the parts of the formatted text that a model is trained to write.
    """
    one = F.struct(
        F.col(turn).alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
    )
    gathered = turns.groupBy(F.col(conversation)).agg(F.sort_array(F.collect_list(one)).alias("turns"))
    formatted = F.array_join(
        F.transform("turns", lambda t: render_safely(t["role"], t["text"])), ""
    )
    source = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return gathered.withColumn("formatted", formatted).select(
        conversation,
        "formatted",
        loss_spans(F.col("formatted")).alias("loss_spans"),
        (parse(F.col("formatted")) == source).alias("identical"),
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what the formatted texts hold: all turns, and the text under the loss mask.

    `turns_sha256` covers role, line break, text, line break of each turn; `loss_sha256` covers
    the assistant's texts with nothing between them.
    """
    said = F.transform(
        parse(F.col("formatted")),
        lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")),
    )
    learned = F.transform(
        "loss_spans",
        lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"])),
    )
    return (
        formatted.withColumns({"said": said, "learned": F.array_join(learned, "")})
        .withColumns(
            {
                "n_turns": F.size("said").cast("long"),
                "turns_sha256": F.sha2(F.array_join("said", ""), 256),
                "loss_chars": F.length("learned").cast("long"),
                "loss_sha256": F.sha2("learned", 256),
                "formatted_chars": F.length("formatted").cast("long"),
            }
        )
        .drop("said", "learned")
    )
