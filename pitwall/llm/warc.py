"""Web archives: pages written as WARC records, and read back as a table of chunks.

Writing is plain Spark: one row is one record, and the separator between rows is the one that
the format puts between records.  So a lost executor costs its tasks only, and any file system
that Spark writes to will do.  Of records with equal payloads of at least MIN_REVISIT bytes,
the one with the largest key holds the payload; the others are revisit records that name it.

The files are gzipped as a whole.

Reading streams each file.  A payload arrives as rows of (record, chunk number), each with the
digest and length up to there, so no record is ever held as a whole; the last chunk of a record
has those of the full payload.

Null payloads are empty ones, and an empty payload is one empty chunk.  Equal keys with equal
payloads are one page stored twice: both hold it.  An empty table gives an archive without
records.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

MIN_REVISIT = 1000
CHUNK_BYTES = 1 << 20
END = "\r\n"
HTTP = f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}{END}"
RECORD = "urn:page:"


def write_archive(
    pages: DataFrame, path: str, *, key: str = "page_id", url: str = "url", html: str = "html"
) -> None:
    """Write one record per row into new files under `path`."""
    records = pages.select(
        F.col(key).alias("key"), F.col(url).alias("url"), F.coalesce(html, F.lit("")).alias("html")
    ).withColumns({"digest": F.sha1("html"), "bytes": F.octet_length("html")})
    repeated = (
        records.where(F.col("bytes") >= MIN_REVISIT)
        .groupBy("digest", "bytes")
        .agg(F.max("key").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    revisit = F.col("original") != F.col("key")
    block = F.concat(F.lit(HTTP), F.when(revisit, "").otherwise(F.col("html")))

    def line(name: str, value, when=None):
        text = F.concat(F.lit(f"{name}: "), value, F.lit(END))
        return text if when is None else F.when(when, text).otherwise("")

    header = F.concat(
        F.lit(f"WARC/1.1{END}"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit(f"<{RECORD}"), F.coalesce(F.col("key").cast("string"), F.lit("")), F.lit(">"))),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", ""), F.col("url").isNotNull()),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        line("WARC-Payload-Length", F.col("bytes").cast("string")),
        line(
            "WARC-Refers-To",
            F.concat(F.lit(f"<{RECORD}"), F.col("original").cast("string"), F.lit(">")),
            revisit,
        ),
        line(
            "WARC-Profile",
            F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            revisit,
        ),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit(END),
    )
    (
        records.join(repeated, ["digest", "bytes"], "left")
        .select(F.concat(header, block).alias("value"))
        .write.option("lineSep", END + END)
        .option("compression", "gzip")
        .text(path)
    )


def read_records(stream, with_data: bool) -> Iterator[dict]:
    """The chunks of all records in a binary stream."""
    held = b""
    while True:
        while (end := held.find(b"\r\n\r\n")) < 0:
            more = stream.read(CHUNK_BYTES)
            if not more:
                return
            held += more
        lines = held[:end].decode("utf-8", "replace").split(END)
        fields = dict(x.split(": ", 1) for x in lines[1:] if ": " in x)
        held, left = held[end + 4 :], int(fields["Content-Length"]) - len(HTTP)
        while len(held) < len(HTTP):
            more = stream.read(CHUNK_BYTES)
            if not more:
                raise EOFError("a record ends early")
            held += more
        held = held[len(HTTP) :]
        row = {
            "record": fields["WARC-Record-ID"].strip("<>").removeprefix(RECORD) or None,
            "type": fields["WARC-Type"],
            "url": fields.get("WARC-Target-URI"),
            "refers_to": fields.get("WARC-Refers-To", "").strip("<>").removeprefix(RECORD) or None,
        }
        digest, size, chunk = hashlib.sha1(), 0, 0
        while True:
            # Every chunk but the last is full, wherever the record stands in the file.
            size_of_chunk = min(CHUNK_BYTES, left)
            while len(held) < size_of_chunk:
                more = stream.read(size_of_chunk - len(held))
                if not more:
                    raise EOFError(f"record {row['record']} ends early")
                held += more
            data, held = held[:size_of_chunk], held[size_of_chunk:]
            digest.update(data)
            size, left = size + len(data), left - len(data)
            so_far = {"bytes": size, "sha1": digest.hexdigest()}
            if row["type"] == "revisit":
                so_far = {
                    "bytes": int(fields["WARC-Payload-Length"]),
                    "sha1": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                }
            yield row | so_far | {"chunk": chunk, "last": not left, "data": data if with_data else None}
            chunk += 1
            if not left:
                break
        while len(held) < 4:
            more = stream.read(CHUNK_BYTES)
            if not more:
                break
            held += more
        held = held[4:]


def read_archive(spark: SparkSession, path: str, *, with_data: bool = True) -> DataFrame:
    """The records under `path` as a table of chunks.

    Columns: `record`, `type`, `url`, `refers_to`, `chunk` (from 0), `last`, `data` (null unless
    asked for), and `bytes` and `sha1` of the payload up to the end of the chunk.  For revisits
    these two are those of the payload they refer to.
    """
    files = spark.read.format("binaryFile").load(path).select("path")
    schema = (
        "record string, type string, url string, refers_to string, bytes long, sha1 string, "
        "chunk int, last boolean, data binary"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import FileSystem

        kinds = pa.schema(
            [
                *((name, pa.string()) for name in ("record", "type", "url", "refers_to")),
                ("bytes", pa.int64()),
                ("sha1", pa.string()),
                ("chunk", pa.int32()),
                ("last", pa.bool_()),
                ("data", pa.binary()),
            ]
        )
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                system, name = FileSystem.from_uri(uri)
                rows, held = [], 0
                with system.open_input_stream(name) as stream:
                    for row in read_records(stream, with_data):
                        rows.append(row)
                        held += len(row["data"] or b"") + 200
                        if held >= 8 * CHUNK_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, kinds)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, kinds)

    return files.mapInArrow(run, schema)
