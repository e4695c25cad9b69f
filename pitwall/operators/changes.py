"""Change detection over the feed: changed responses, team paging and token checkpoints.

The conditional GET of a poller becomes a comparison of each response's token with the latest
token seen before it for the same endpoint.  That is an ordered scan per endpoint, and one
live endpoint may hold a large share of all rows, so the scan is split in two levels: a window
inside (endpoint, time bucket) groups, whose sizes are bounded by the fetch rate, and a window
over one summary row per bucket that carries the last token into the next bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import utc_date

# Width of the time buckets that split one endpoint's history.
BUCKET_SECONDS = 3600


def response_ids(ok: DataFrame) -> DataFrame:
    """One narrow row per distinct (endpoint, fetched_at, etag) of status-200 responses."""
    return ok.select("endpoint", "fetched_at", "etag").distinct()


def keep_responses(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of `rows` whose (endpoint, fetched_at, etag) is in `ids` (null tokens match)."""
    i = ids.select(
        F.col("endpoint").alias("_e"), F.col("fetched_at").alias("_f"), F.col("etag").alias("_t")
    )
    cond = (
        (rows["endpoint"] == i["_e"]) & (rows["fetched_at"] == i["_f"])
        & rows["etag"].eqNullSafe(i["_t"])
    )
    return rows.join(i, cond, "left_semi")


def previous_tokens(ids: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Add `prev_etag`: the latest non-null token among earlier rows of the same endpoint."""
    micros = F.unix_micros("fetched_at")
    bucket = F.floor(micros / F.lit(bucket_seconds * 1_000_000))
    rows = ids.withColumns({"_b": bucket, "_us": micros})
    # Strictly earlier fetches only: responses fetched at the same instant are peers.
    before = Window.partitionBy("endpoint", "_b").orderBy("_us").rangeBetween(
        Window.unboundedPreceding, -1
    )
    rows = rows.withColumn("_prev_in", F.last("etag", ignorenulls=True).over(before))
    last_of_bucket = rows.groupBy("endpoint", "_b").agg(
        F.max_by("etag", F.when(F.col("etag").isNotNull(), F.col("fetched_at"))).alias("_last")
    )
    earlier = Window.partitionBy("endpoint").orderBy("_b").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = last_of_bucket.select(
        "endpoint", "_b", F.last("_last", ignorenulls=True).over(earlier).alias("_carry")
    )
    return (
        rows.join(carry, ["endpoint", "_b"], "left")
        .withColumn("prev_etag", F.coalesce("_prev_in", "_carry"))
        .drop("_b", "_us", "_prev_in", "_carry")
    )


def changed_ids(ids: DataFrame, etags: DataFrame) -> DataFrame:
    """Responses to process: (endpoint, fetched_at, etag) of the changed ones.

    A response is changed when it carries no token, or when its token differs from the
    latest token seen earlier for the endpoint, or, with none earlier, from the stored one.
    Only the latest token counts, so tokens A, B, A are three changes.
    """
    stored = etags.select("endpoint", F.col("etag").alias("_stored"))
    prev = previous_tokens(ids).join(stored, "endpoint", "left")
    last_seen = F.coalesce(F.col("prev_etag"), F.col("_stored"))
    changed = F.col("etag").isNull() | last_seen.isNull() | (F.col("etag") != last_seen)
    return prev.filter(changed).select("endpoint", "fetched_at", "etag")


def not_older_than_token(rows: DataFrame, etags: DataFrame) -> DataFrame:
    """Drop responses fetched before the response whose token is stored for the endpoint.

    A token without a fetch time counts as fetched when it was last updated.
    """
    token_at = F.coalesce("fetched_at", "updated_at").alias("_token_at")
    stored = etags.select("endpoint", token_at)
    kept = rows.join(stored, "endpoint", "left").filter(
        F.col("_token_at").isNull() | (F.col("fetched_at") >= F.col("_token_at"))
    )
    return kept.drop("_token_at")


def keep_responses_once(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of `rows` whose response is in `ids`; of equal rows, the first one in the files.

    `rows` must read Parquet files, without a projection so far.  Copies are told apart by a
    digest of the body and by their place in the files, so no body is moved to find them.
    """
    place = {"_file": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index")}
    placed = rows.withColumns(place)
    others = [c for c in rows.columns if c != "body"]
    narrow = placed.select(*others, F.sha2("body", 256).alias("_digest"), *place)
    first = (
        keep_responses(narrow, ids)
        .groupBy(*others, "_digest")
        .agg(F.min(F.struct(*place)).alias("first"))
        .select("first.*")
    )
    return placed.join(first, list(place), "left_semi").select(*rows.columns)


def changed_responses(ok: DataFrame, etags: DataFrame) -> DataFrame:
    """Status-200 rows of the landed files (repeats once) whose token changed, all columns."""
    return keep_responses_once(ok, changed_ids(response_ids(ok), etags))


def token_checkpoint(processed: DataFrame) -> DataFrame:
    """Per endpoint, the token of the newest processed response that carries one."""
    with_token = processed.filter(F.col("etag").isNotNull())
    newest = F.max_by(F.struct("etag", "fetched_at"), "fetched_at").alias("t")
    return with_token.groupBy("endpoint").agg(newest).select("endpoint", "t.etag", "t.fetched_at")


def stale_responses(responses: DataFrame) -> DataFrame:
    """Per endpoint and landing day, responses that landed after a newer one was applied.

    `responses` has endpoint, fetched_at, landed_at and `accepted`.  The latest fetch applied
    before a landing is found in two steps, within an hour of landing and over the hours
    before, so that a busy endpoint is spread over many tasks.
    """
    landed = F.unix_micros("landed_at")
    rows = responses.withColumns(
        {
            "_hour": F.floor(landed / F.lit(BUCKET_SECONDS * 1_000_000)),
            "_us": landed,
            "_applied": F.when(F.col("accepted"), F.col("fetched_at")),
        }
    )
    before = Window.partitionBy("endpoint", "_hour").orderBy("_us").rangeBetween(
        Window.unboundedPreceding, -1
    )
    earlier = Window.partitionBy("endpoint").orderBy("_hour").rowsBetween(
        Window.unboundedPreceding, -1
    )
    hours = rows.groupBy("endpoint", "_hour").agg(F.max("_applied").alias("_latest"))
    hours = hours.select("endpoint", "_hour", F.max("_latest").over(earlier).alias("_carry"))
    newest = F.greatest(F.max("_applied").over(before), F.col("_carry"))
    behind = (F.unix_micros("newest") - F.unix_micros("fetched_at")) / 1_000_000
    return (
        rows.join(hours, ["endpoint", "_hour"])
        .withColumn("newest", newest)
        .filter(F.col("newest") > F.col("fetched_at"))
        .groupBy("endpoint", utc_date(F.col("landed_at")).alias("landing_day"))
        .agg(F.count(F.lit(1)).alias("n_stale"), F.max(behind).alias("max_behind_seconds"))
    )


# Team pages 0-49 are scanned; the scan stops at the first page empty after exclusions.
MAX_TEAM_PAGES = 50


def latest_pages(team_pages: DataFrame, max_pages: int = MAX_TEAM_PAGES) -> DataFrame:
    """The latest usable response of each page below `max_pages`.

    `team_pages` has one row per usable team-page response: `endpoint`, `fetched_at`, `page`
    and `n_teams` (elements left after the band exclusion).
    """
    return (
        team_pages.filter(F.col("page").between(0, max_pages - 1))
        .groupBy("page")
        .agg(F.max_by(F.struct("endpoint", "fetched_at", "n_teams"), "fetched_at").alias("r"))
        .select("page", "r.*")
    )


def paged_scan(team_pages: DataFrame, max_pages: int = MAX_TEAM_PAGES) -> DataFrame:
    """Choose the team pages to load.

    Per page the latest usable response counts.  The cutoff is the smallest page whose latest
    response is empty (`max_pages` if none); pages missing from the feed do not stop the scan.
    Output: page, endpoint, fetched_at, n_teams of the pages below the cutoff.
    """
    latest = latest_pages(team_pages, max_pages)
    # `latest` has at most `max_pages` rows, so one window over all of them is bounded.
    everything = Window.partitionBy()
    first_empty = F.min(F.when(F.col("n_teams") == 0, F.col("page"))).over(everything)
    return (
        latest.withColumn("_cutoff", F.coalesce(first_empty, F.lit(max_pages)))
        .filter(F.col("page") < F.col("_cutoff"))
        .select("page", "endpoint", "fetched_at", F.col("n_teams").cast("int").alias("n_teams"))
    )
