"""The landed feed: one row per API fetch, with its status, change token and JSON body.

Reading goes through three narrow steps, none of which moves a body between tasks:

* `responses_of_kind` keeps the fetches of one endpoint family (prefix and suffix tests that
  reach the Parquet scan) and derives `kind` and `param` from the path;
* `landed_ok` keeps status 200 (exact repeated rows are not removed here: every consumer
  is insensitive to them, which saves a shuffle of the bodies);
* `parse_bodies` parses each body under its kind's declared schema and tells a valid document
  (including JSON `null` and `[]`) from text that is not JSON of that shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.columns import endpoint_kind, endpoint_param
from pitwall.schemas import ENDPOINT_TEMPLATES, PAYLOAD_TYPES, RESPONSES_DDL

RESPONSE_COLUMNS = ["endpoint", "status", "etag", "body", "fetched_at", "landed_at"]


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read landed responses (Parquet) under the declared schema."""
    return spark.read.schema(RESPONSES_DDL).parquet(path)


def with_endpoint_parts(df: DataFrame) -> DataFrame:
    """Add `kind` and `param` derived from the endpoint path."""
    return df.withColumns(
        {"kind": endpoint_kind("endpoint"), "param": endpoint_param("endpoint")}
    )


def _family_filter(kind: str) -> Column:
    prefix, _, suffix = ENDPOINT_TEMPLATES[kind].partition("{}")
    cond = F.col("endpoint").startswith(prefix)
    if suffix:
        cond = cond & F.col("endpoint").endswith(suffix)
    return cond


def responses_of_kind(responses: DataFrame, kinds: str | tuple[str, ...]) -> DataFrame:
    """Fetches of the given endpoint kinds, with `kind` and `param`.

    The prefix/suffix tests are pushed to the Parquet reader; the exact template match
    follows.
    """
    kinds = (kinds,) if isinstance(kinds, str) else tuple(kinds)
    cond = None
    for k in kinds:
        c = _family_filter(k)
        cond = c if cond is None else (cond | c)
    df = with_endpoint_parts(responses.filter(cond))
    return df.filter(F.col("kind").isin(*kinds))


def landed_ok(responses: DataFrame, kinds: str | tuple[str, ...]) -> DataFrame:
    """Status-200 fetches of the given kinds.

    Exact repeated rows are kept: they parse into identical rows, and every consumer
    (newest row per key, per-response counts of distinct positions, de-duplicated
    violations) counts them once.
    """
    df = responses.filter(F.col("status") == 200).select(*RESPONSE_COLUMNS)
    return responses_of_kind(df, kinds)


def parse_bodies(df: DataFrame, kind: str) -> DataFrame:
    """Parse `body` under the payload schema of `kind`.

    Adds `doc` (the parsed value; null for a JSON `null`) and `is_valid` (false when the text
    is not JSON of the kind's shape: truncated, an object where an array belongs, ...).
    The body is wrapped as `{"v": <body>}` so a top-level `null` is told apart from a
    document that fails to parse.  The parser stops at the end of the first document, whatever
    text follows; so the body must also count as one element of an array.
    """
    schema = f"v {PAYLOAD_TYPES[kind]}, _corrupt STRING"
    wrapped = F.concat(F.lit('{"v":'), F.col("body"), F.lit("}"))
    parsed = F.from_json(
        wrapped, schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}
    )
    elements = F.json_array_length(F.concat(F.lit("["), F.col("body"), F.lit(",0]")))
    valid = F.coalesce(elements == 2, F.lit(False)) & F.col("_parsed._corrupt").isNull()
    if PAYLOAD_TYPES[kind] == "ARRAY<STRING>":
        # A string field accepts any JSON value as text; a list of keys must hold strings.
        shape = F.schema_of_variant(F.try_parse_json(F.col("body")))
        valid = valid & shape.isin("ARRAY<STRING>", "ARRAY<VOID>", "VOID")
    return (
        df.withColumn("_parsed", parsed)
        .withColumns({"doc": F.col("_parsed.v"), "is_valid": valid})
        .drop("_parsed")
    )


def parsed_responses(responses: DataFrame, kind: str) -> DataFrame:
    """All status-200 fetches of one kind, parsed, valid or not."""
    return parse_bodies(landed_ok(responses, kind), kind)


def usable_responses(responses: DataFrame, kind: str) -> DataFrame:
    """Status-200 fetches of one kind whose body is valid JSON of the kind's shape."""
    return parsed_responses(responses, kind).filter("is_valid").drop("is_valid")
