"""Helpers shared by the text operators: rows through Arrow, words and code points.

Every operator receives a table with a text column and any other columns.  The input row
travels beside the computed columns inside one struct column named `doc`, so that an extra
input column can never clash with a computed one, and rows with repeated or null ids keep
their own results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_type

# Text is handled in pieces of at most this many code points, whatever a document's length.
BLOCK_CHARS = 1 << 20


def carried(df: DataFrame, carry: Iterable[str] | None, text: str) -> DataFrame:
    """The table as (doc, text): `doc` holds the columns to carry (None: all, []: just true)."""
    names = df.columns if carry is None else list(carry)
    return df.select(
        (F.struct(*[F.col(f"`{c}`") for c in names]) if names else F.lit(True)).alias("doc"),
        F.col(f"`{text}`").alias("text"),
    )


def map_texts(
    df: DataFrame,
    fields: list[tuple[str, str]],
    compute: Callable[[list[str | None]], dict[str, object]],
    *,
    text: str = "text",
    carry: Iterable[str] | None = None,
    at_once: int = 2000,
) -> DataFrame:
    """Columns computed from batches of whole texts, beside the carried input row.

    `fields` names the computed columns and their SQL types.  `compute` takes up to `at_once`
    texts (null: None) and returns one list or array per computed column.
    """
    source = carried(df, carry, text)
    schema = T.StructType([source.schema["doc"]])
    for name, kind in fields:
        schema = schema.add(name, T.DataType.fromDDL(kind))
    kinds = {f.name: to_arrow_type(f.dataType) for f in schema.fields[1:]}

    def column(values: object, kind: pa.DataType) -> pa.Array:
        return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, at_once) for b in batches for i in range(0, b.num_rows, at_once)):
            columns = compute(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(column(columns[x], kinds[x]) for x in kinds)],
                names=["doc", *kinds],
            )

    return source.mapInArrow(run, schema)


def code_blocks(
    texts: Iterable[str | None], overlap: int = 0, size: int = BLOCK_CHARS
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Code points of many texts in blocks: (code points, text number of each).

    A text longer than a block continues in the next one, which repeats its last `overlap`
    code points.  A block holds at most 2^15 texts.
    """
    parts: list[str] = []
    rows: list[int] = []
    held = 0

    def block() -> tuple[np.ndarray, np.ndarray]:
        codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)
        return codes, np.repeat(np.array(rows), [len(p) for p in parts])

    for row, text in enumerate(texts):
        text, at = text or "", 0
        while at < len(text):
            piece = text[at : at + size - held]
            parts.append(piece)
            rows.append(row)
            held += len(piece)
            at += len(piece)
            if at < len(text):
                at = max(at - overlap, at - len(piece) + 1)
            if held >= size or len(parts) >= 1 << 15:
                yield block()
                parts, rows, held = [], [], 0
    if parts:
        yield block()
