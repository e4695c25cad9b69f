"""Reports over the landed feed: what each parsing, reshaping and normalizing step yields.

Each function takes a session and a data folder and returns a lazy DataFrame.  Only status
200 responses whose body is valid JSON of the endpoint's shape are read ("usable"); repeated
copies of one response count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.columns import parse_date
from pitwall.operators.filters import (
    exclude_event_keys as _exclude_event_keys,
)
from pitwall.operators.filters import (
    exclude_event_types as _exclude_event_types,
)
from pitwall.operators.filters import (
    exclude_cancelled as _exclude_cancelled,
)
from pitwall.operators.filters import (
    exclude_team_keys as _exclude_team_keys,
)
from pitwall.operators.filters import (
    exclude_team_numbers as _exclude_team_numbers,
)
from pitwall.operators.drift import drift_of_tables
from pitwall.operators.merge import newest_per_key
from pitwall.operators import normalize as N
from pitwall.operators.ratings import standings_history as _standings_history
from pitwall.operators.reshape import with_side_breakdown
from pitwall.operators.stats import load_counts as _load_counts
from pitwall.operators.views import (
    join_extra_stats_labels as _join_extra_stats_labels,
)
from pitwall.operators.views import (
    join_ranking_labels as _join_ranking_labels,
)
from pitwall.operators.views import semi_event_roster as _semi_event_roster
from pitwall.operators.views import semi_known_teams as _semi_known_teams
from pitwall.plans.inputs import responses, stored
from pitwall.schemas import TABLES
from pitwall.sources.feed import usable_responses, with_endpoint_parts
from pitwall.sources.scan import (
    element_json,
    scan_envelope_details,
    scan_envelope_header,
    scan_keys,
    scan_records,
)

_ID = ["endpoint", "fetched_at"]


def _usable(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return usable_responses(responses(spark, data_dir), kind)


def _once(df: DataFrame, key: list[str]) -> DataFrame:
    """Repeated copies of one response give identical rows: keep each key once."""
    return df.dropDuplicates(key)


# --- scans --------------------------------------------------------------------------------------

def scan_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Array-of-object bodies, one row per element with its position and compact JSON."""
    out = None
    for kind in ("teams", "events", "matches", "alliances"):
        elements = scan_records(_usable(spark, data_dir, kind))
        if kind == "matches":
            # The breakdown is free-form JSON: re-embed it as JSON, not as a string.
            elements = elements.withColumn(
                "e", F.col("e").withField("score_breakdown",
                                          F.try_parse_json(F.col("e.score_breakdown")))
            )
        part = element_json(elements)
        out = part if out is None else out.unionByName(part)
    return _once(out, [*_ID, "pos"])


def scan_json_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster bodies, one team key per element, as given."""
    df = scan_keys(_usable(spark, data_dir, "event_teams"))
    return _once(df.select(*_ID, "pos", "team_key"), [*_ID, "pos"])


def scan_json_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rankings bodies split into one header row and their standing rows."""
    usable = _usable(spark, data_dir, "rankings")
    details = scan_envelope_details(usable).select(
        *_ID, F.lit("detail").alias("part"), F.col("pos").cast("int").alias("pos"),
        F.col("e.team_key").alias("team_key"), F.col("e.rank").alias("rank"),
        F.lit(None).cast("int").alias("n_labels"),
    )
    headers = scan_envelope_header(usable).select(
        *_ID, F.lit("header").alias("part"), F.lit(None).cast("int").alias("pos"),
        F.lit(None).cast("string").alias("team_key"), F.lit(None).cast("int").alias("rank"),
        F.size("sort_order_info").cast("int").alias("n_labels"),
    )
    return _once(details.unionByName(headers), [*_ID, "part", "pos"])


def endpoint_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct endpoint with its template kind and parameter."""
    eps = responses(spark, data_dir).select("endpoint").distinct()
    return with_endpoint_parts(eps).select("endpoint", "kind", "param")


# --- filters ------------------------------------------------------------------------------------

def exclude_team_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team-page elements kept after dropping null and reserved team numbers."""
    df = N.team_elements(_usable(spark, data_dir, "teams"))
    return _once(_exclude_team_numbers(df).select(*_ID, "pos", "team_number"), [*_ID, "pos"])


def exclude_team_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster elements kept after dropping bad, reserved and null team keys."""
    df = scan_keys(_usable(spark, data_dir, "event_teams"))
    return _once(_exclude_team_keys(df).select(*_ID, "pos", "team_key"), [*_ID, "pos"])


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many elements each kind drops for a null key."""
    rosters = scan_keys(_usable(spark, data_dir, "event_teams")).filter(
        F.col("team_key").isNull()
    ).select(*_ID, "pos", F.lit(0).alias("sub"))
    sides = N.match_members(_usable(spark, data_dir, "matches")).filter(
        F.col("team_key").isNull()
    ).select(*_ID, "pos", F.col("_sub").alias("sub"))
    picks = N.alliance_picks(_usable(spark, data_dir, "alliances")).filter(
        F.col("team_key").isNull()
    ).select(*_ID, "pos", F.col("pick_order").alias("sub"))
    events = N.surviving_events(_usable(spark, data_dir, "events")).filter(
        F.col("district").isNull()
    ).select(*_ID, "pos", F.lit(0).alias("sub"))
    out = None
    for kind, df in (("event_teams", rosters), ("matches", sides), ("alliances", picks),
                     ("events", events)):
        n = _once(df, [*_ID, "pos", "sub"]).agg(F.count(F.lit(1)).alias("n_dropped"))
        part = n.select(F.lit(kind).alias("kind"), F.col("n_dropped").cast("long"))
        out = part if out is None else out.unionByName(part)
    return out


def _newest_event_field(df: DataFrame, field: str) -> DataFrame:
    return newest_per_key(
        df.select("key", field, *_ID, "pos", F.lit(0).alias("sub")), ["key"]
    ).select("key", field)


def exclude_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct event keys kept after dropping null and non-competition types."""
    df = _exclude_event_types(N.event_elements(_usable(spark, data_dir, "events")))
    return _newest_event_field(df, "event_type")


def exclude_event_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct event keys kept after dropping null and fixed excluded keys."""
    df = _exclude_event_keys(N.event_elements(_usable(spark, data_dir, "events")))
    return df.select("key").distinct()


def exclude_cancelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct event keys kept after dropping null and cancelled names."""
    df = _exclude_cancelled(N.event_elements(_usable(spark, data_dir, "events")))
    return _newest_event_field(df, "name")


# --- reshaping ----------------------------------------------------------------------------------

def struct_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """District key and year lifted from each event element."""
    df = N.event_elements(_usable(spark, data_dir, "events")).select(
        *_ID, "pos",
        F.col("district.key").alias("district_key"),
        F.col("district.year").alias("district_year"),
    )
    return _once(df, [*_ID, "pos"])


def unnest_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """The record of each standing expanded into wins, losses, ties."""
    df = scan_envelope_details(_usable(spark, data_dir, "rankings")).select(
        *_ID, "pos", "e.record.*"
    )
    return _once(df.select(*_ID, "pos", "wins", "losses", "ties"), [*_ID, "pos"])


def unpivot_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each match element as a red row and a blue row, even when a side is null."""
    df = N.match_sides(_usable(spark, data_dir, "matches")).select(
        *_ID, "pos", "alliance_color",
        F.col("side.score").alias("score"),
        F.size("side.team_keys").cast("int").alias("n_team_keys"),
    )
    return _once(df, [*_ID, "pos", "alliance_color"])


def explode_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per team key listed on a match side, nulls and repeats kept."""
    df = N.match_members(_usable(spark, data_dir, "matches"))
    cols = [*_ID, "pos", "alliance_color", "slot"]
    return _once(df.select(*cols, "team_key"), cols)


def membership_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surrogate and dq flags of each side member; never null."""
    df = N.match_members(_usable(spark, data_dir, "matches"))
    cols = [*_ID, "pos", "alliance_color", "slot"]
    return _once(df.select(*cols, "is_surrogate", "is_dq"), cols)


def explode_with_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per alliance pick with its 1-based position."""
    df = N.alliance_picks(_usable(spark, data_dir, "alliances"))
    cols = [*_ID, "pos", "pick_order"]
    return _once(df.select(*cols, "team_key"), cols)


def positional_default_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alliance names, unnamed ones defaulted to `Alliance <position>`."""
    df = N.alliance_elements(_usable(spark, data_dir, "alliances"))
    return _once(df.select(*_ID, "pos", "name"), [*_ID, "pos"])


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event start and end dates parsed as yyyy-MM-dd; invalid text gives null."""
    df = N.event_elements(_usable(spark, data_dir, "events")).select(
        *_ID, "pos",
        parse_date("start_date").alias("start_date"),
        parse_date("end_date").alias("end_date"),
    )
    return _once(df, [*_ID, "pos"])


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four epoch-second match times as UTC timestamps."""
    df = N.normalize_matches(_usable(spark, data_dir, "matches")).select(
        *_ID, "pos", "time", "actual_time", "predicted_time", "post_result_time"
    )
    return _once(df, [*_ID, "pos"])


def json_side_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each side's member of its match's score breakdown, as JSON text."""
    df = with_side_breakdown(N.match_sides(_usable(spark, data_dir, "matches"))).select(
        *_ID, "pos", "alliance_color", F.col("score_breakdown").alias("breakdown")
    )
    return _once(df, [*_ID, "pos", "alliance_color"])


# --- normalized tables --------------------------------------------------------------------------

def _normalized(spark: SparkSession, data_dir: str, table: str, kind: str) -> DataFrame:
    tagged = N.NORMALIZERS[table](_usable(spark, data_dir, kind))
    return newest_per_key(tagged, TABLES[table].key)


def normalize_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team profiles from team pages, newest response per key, minus the reserved band."""
    return N.table_rows(_normalized(spark, data_dir, "teams", "teams"), "teams")


def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filtered events with district key and parsed dates, newest response per key."""
    df = _normalized(spark, data_dir, "events", "events")
    return df.select(
        "key", "district_key", "parent_event_key", "name", "event_type", "year",
        "start_date", "end_date", "timezone", "lat", "lng", "division_keys",
    )


def normalize_event_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Districts of surviving events, newest response per key."""
    df = _normalized(spark, data_dir, "event_districts", "events")
    return N.table_rows(df, "event_districts")


def normalize_event_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct roster pairs with valid, non-band team keys."""
    return N.table_rows(_normalized(spark, data_dir, "event_teams", "event_teams"),
                        "event_teams")


def normalize_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match headers, newest response per key."""
    return N.table_rows(_normalized(spark, data_dir, "matches", "matches"), "matches")


def normalize_match_alliances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two side rows per match, newest response per key."""
    return N.table_rows(_normalized(spark, data_dir, "match_alliances", "matches"),
                        "match_alliances")


def normalize_match_alliance_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team slots per match and side, newest response per key."""
    return N.table_rows(_normalized(spark, data_dir, "match_alliance_teams", "matches"),
                        "match_alliance_teams")


def normalize_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qualification standings, newest response per key."""
    return N.table_rows(_normalized(spark, data_dir, "rankings", "rankings"), "rankings")


def normalize_ranking_event_infos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking labels per event from its newest non-null rankings response."""
    return N.table_rows(_normalized(spark, data_dir, "ranking_event_infos", "rankings"),
                        "ranking_event_infos")


def normalize_alliances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Playoff alliances, newest response per key."""
    return N.table_rows(_normalized(spark, data_dir, "alliances", "alliances"), "alliances")


def normalize_alliance_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alliance picks in order, newest response per key."""
    return N.table_rows(_normalized(spark, data_dir, "alliance_teams", "alliances"),
                        "alliance_teams")


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct districts of surviving events over all four columns (not by key)."""
    tagged = N.normalize_event_districts(_usable(spark, data_dir, "events"))
    return N.table_rows(tagged, "event_districts").distinct()


def newest_row_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each match key with the event key and fetch time of the newest response listing it."""
    df = _normalized(spark, data_dir, "matches", "matches")
    return df.select("key", "event_key", "fetched_at")


# --- semi joins and per-response counts ---------------------------------------------------------

def semi_event_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed match slots whose team is on the stored roster of the request's event."""
    slots = normalize_match_alliance_teams(spark, data_dir)
    kept = _semi_event_roster(slots, stored(spark, data_dir, "event_teams"))
    return kept.select("match_key", "alliance_color", "team_key", "event_key")


def rostered_match_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which rostered teams played in each match, on which side, surrogate or dq."""
    slots = normalize_match_alliance_teams(spark, data_dir)
    kept = _semi_event_roster(slots, stored(spark, data_dir, "event_teams"))
    return N.table_rows(kept, "match_alliance_teams")


def semi_known_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed roster pairs whose team exists among the stored teams."""
    pairs = normalize_event_teams(spark, data_dir)
    return _semi_known_teams(pairs, stored(spark, data_dir, "teams")).select(
        "event_key", "team_key"
    )


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each usable match response yields for matches, sides and slots."""
    return _load_counts(_usable(spark, data_dir, "matches"))


def join_ranking_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standing values paired with their labels from the newest usable response per event."""
    usable = _usable(spark, data_dir, "rankings")
    newest = usable.groupBy("endpoint").agg(
        F.max_by(F.struct("param", "doc"), "fetched_at").alias("r")
    )
    latest = newest.select("r.param", "r.doc", "endpoint")
    standings = latest.select(
        F.col("param").alias("event_key"), F.explode("doc.rankings").alias("e")
    ).select("event_key", "e.team_key", "e.sort_orders")
    infos = latest.select(F.col("param").alias("event_key"), "doc.sort_order_info")
    return _join_ranking_labels(standings, infos)


def join_extra_stats_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additional values of each standing with their names and numbers of decimals."""
    return _join_extra_stats_labels(
        normalize_rankings(spark, data_dir), normalize_ranking_event_infos(spark, data_dir)
    )


def standings_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each team's standing changed during an event."""
    return _standings_history(_usable(spark, data_dir, "rankings"))


def table_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored table against the rows that the feed yields for it."""
    teams, roster = (stored(spark, data_dir, t) for t in ("teams", "event_teams"))
    parts = []
    for name, kind in (
        ("teams", "teams"), ("event_districts", "events"), ("events", "events"),
        ("event_teams", "event_teams"), ("matches", "matches"), ("match_alliances", "matches"),
        ("match_alliance_teams", "matches"), ("rankings", "rankings"),
        ("alliances", "alliances"), ("alliance_teams", "alliances"),
    ):
        fresh = N.table_rows(_normalized(spark, data_dir, name, kind), name)
        if name == "event_teams":
            fresh = _semi_known_teams(fresh, teams)
        if name in ("match_alliance_teams", "rankings", "alliance_teams"):
            fresh = _semi_event_roster(fresh, roster)
        parts.append((TABLES[name], fresh, stored(spark, data_dir, name)))
    return drift_of_tables(parts)
