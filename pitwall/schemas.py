"""Declared schemas: the JSON payload of each endpoint kind and the stored entity tables.

Every schema is explicit; nothing is ever inferred from the data.  Table specs carry the
primary key, the required (NOT NULL) columns, the declared patterns and bounds, and the
foreign keys, and they drive projection, validation and merging alike.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StructType

# ---------------------------------------------------------------------------------------------
# Landed feed
# ---------------------------------------------------------------------------------------------

RESPONSES_DDL = (
    "endpoint STRING, status INT, etag STRING, body STRING, "
    "fetched_at TIMESTAMP, landed_at TIMESTAMP"
)

# Endpoint templates per kind.  `{}` is the single parameter (page, year or event key).
ENDPOINT_TEMPLATES = {
    "teams": "/teams/{}",
    "events": "/events/{}",
    "event_teams": "/event/{}/teams/keys",
    "matches": "/event/{}/matches",
    "rankings": "/event/{}/rankings",
    "alliances": "/event/{}/alliances",
}

# Kinds whose parameter is an event key.
EVENT_KINDS = ("event_teams", "matches", "rankings", "alliances")

_SIDE = (
    "STRUCT<score: INT, team_keys: ARRAY<STRING>, surrogate_team_keys: ARRAY<STRING>, "
    "dq_team_keys: ARRAY<STRING>>"
)
_RECORD = "STRUCT<wins: INT, losses: INT, ties: INT>"
_LABELS = "ARRAY<STRUCT<name: STRING, precision: INT>>"

# Payload schema per endpoint kind (the JSON body).  Undeclared fields are ignored, missing
# ones read as null; `score_breakdown` is free-form and kept as JSON text.
PAYLOAD_TYPES = {
    "teams": (
        "ARRAY<STRUCT<key: STRING, team_number: INT, nickname: STRING, name: STRING, "
        "school_name: STRING, city: STRING, state_prov: STRING, country: STRING, "
        "postal_code: STRING, website: STRING, rookie_year: INT>>"
    ),
    "events": (
        "ARRAY<STRUCT<key: STRING, name: STRING, event_code: STRING, event_type: INT, "
        "district: STRUCT<key: STRING, abbreviation: STRING, display_name: STRING, year: INT>, "
        "city: STRING, state_prov: STRING, country: STRING, start_date: STRING, "
        "end_date: STRING, year: INT, short_name: STRING, event_type_string: STRING, "
        "week: INT, address: STRING, postal_code: STRING, gmaps_place_id: STRING, "
        "gmaps_url: STRING, lat: DOUBLE, lng: DOUBLE, location_name: STRING, "
        "timezone: STRING, website: STRING, first_event_id: STRING, "
        "first_event_code: STRING, division_keys: ARRAY<STRING>, parent_event_key: STRING, "
        "playoff_type: INT, playoff_type_string: STRING>>"
    ),
    "event_teams": "ARRAY<STRING>",
    "matches": (
        "ARRAY<STRUCT<key: STRING, comp_level: STRING, set_number: INT, match_number: INT, "
        f"alliances: STRUCT<red: {_SIDE}, blue: {_SIDE}>, "
        "winning_alliance: STRING, event_key: STRING, time: BIGINT, actual_time: BIGINT, "
        "predicted_time: BIGINT, post_result_time: BIGINT, score_breakdown: STRING>>"
    ),
    "rankings": (
        "STRUCT<rankings: ARRAY<STRUCT<team_key: STRING, rank: INT, matches_played: INT, "
        f"dq: INT, qual_average: DOUBLE, record: {_RECORD}, extra_stats: ARRAY<DOUBLE>, "
        f"sort_orders: ARRAY<DOUBLE>>>, extra_stats_info: {_LABELS}, "
        f"sort_order_info: {_LABELS}>"
    ),
    "alliances": (
        "ARRAY<STRUCT<name: STRING, picks: ARRAY<STRING>, "
        "backup: STRUCT<`in`: STRING, `out`: STRING>, "
        "status: STRUCT<playoff_average: DOUBLE, playoff_type: INT, status: STRING, "
        f"level: STRING, record: {_RECORD}, current_level_record: {_RECORD}, "
        "advanced_to_round_robin_finals: BOOLEAN, double_elim_round: STRING, "
        "round_robin_rank: INT>>>"
    ),
}

# ---------------------------------------------------------------------------------------------
# Stored tables
# ---------------------------------------------------------------------------------------------

AUDIT_DDL = "created_at TIMESTAMP, updated_at TIMESTAMP"


@dataclass(frozen=True)
class Reference:
    """A foreign key: `columns` of the child refer to `parent_columns` of `parent`.

    `same_element`: the element of a response that gives the child row also gives its parent.
    """

    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]
    same_element: bool = False


@dataclass(frozen=True)
class TableSpec:
    """Everything the pipeline knows about one entity table."""

    name: str
    ddl: str
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    patterns: dict[str, str] = field(default_factory=dict)
    # column -> (low, high); None is an open end.  Bounds are inclusive.
    ranges: dict[str, tuple[float | None, float | None]] = field(default_factory=dict)
    references: tuple[Reference, ...] = ()
    # Column holding an event or match key whose first four characters are the season.
    season_from: str | None = None
    # Folder name of the stored table when it differs from the logical name.
    stored_as: str | None = None

    @property
    def columns(self) -> list[str]:
        return [c.strip().split(" ")[0].strip("`") for c in _split_ddl(self.ddl)]

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def stored_schema(self) -> StructType:
        return StructType.fromDDL(f"{self.ddl}, {AUDIT_DDL}")

    @property
    def folder(self) -> str:
        return self.stored_as or self.name


def _split_ddl(ddl: str) -> list[str]:
    """Split a DDL column list on top-level commas."""
    parts, depth, cur = [], 0, []
    for ch in ddl:
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append("".join(cur).strip())
            cur = []
        else:
            cur.append(ch)
    if cur:
        parts.append("".join(cur).strip())
    return parts


# Declared value patterns.  The match-key pattern is the corrected one (qualification keys
# carry no second "m").  Patterns are whole-value and case-sensitive; `\z` stops `$` from
# accepting a trailing newline.
TEAM_KEY_RE = r"^frc\d+\z"
EVENT_KEY_RE = r"^\d{4}[a-z0-9]+\z"
DISTRICT_KEY_RE = r"^\d{4}[a-z]+\z"
MATCH_KEY_RE = r"^\d{4}[a-z0-9]+_(qm\d+|(ef|qf|sf|f)\d*m\d+)\z"
COLOR_RE = r"^(red|blue)\z"
WINNER_RE = r"^(red|blue|)\z"
LEVEL_RE = r"^(qm|ef|qf|sf|f)\z"
ALLIANCE_STATUS_RE = r"^(eliminated|playing|won)\z"
DOUBLE_ELIM_ROUND_RE = r"^(Finals|Round [1-5])\z"

POSITIVE = (1, None)
NON_NEGATIVE = (0, None)
FROM_1992 = (1992, None)

TEAMS = TableSpec(
    name="teams",
    ddl=(
        "key STRING, team_number INT, nickname STRING, name STRING, school_name STRING, "
        "city STRING, state_prov STRING, country STRING, postal_code STRING, website STRING, "
        "rookie_year INT"
    ),
    key=("key",),
    required=("key", "team_number", "nickname", "name"),
    patterns={"key": TEAM_KEY_RE},
    ranges={"team_number": (1, None), "rookie_year": FROM_1992},
)

EVENT_DISTRICTS = TableSpec(
    name="event_districts",
    ddl="key STRING, year INT, abbreviation STRING, display_name STRING",
    key=("key",),
    required=("key", "year", "abbreviation", "display_name"),
    patterns={"key": DISTRICT_KEY_RE},
    ranges={"year": FROM_1992},
    season_from=None,
    stored_as="districts",
)

EVENTS = TableSpec(
    name="events",
    ddl=(
        "key STRING, district_key STRING, parent_event_key STRING, name STRING, "
        "event_code STRING, event_type INT, event_type_string STRING, year INT, "
        "start_date DATE, end_date DATE, week INT, short_name STRING, city STRING, "
        "state_prov STRING, country STRING, postal_code STRING, address STRING, "
        "location_name STRING, timezone STRING, lat DOUBLE, lng DOUBLE, website STRING, "
        "gmaps_place_id STRING, gmaps_url STRING, first_event_id STRING, "
        "first_event_code STRING, playoff_type INT, playoff_type_string STRING, "
        "division_keys ARRAY<STRING>"
    ),
    key=("key",),
    required=(
        "key", "name", "event_code", "event_type", "event_type_string", "year",
        "start_date", "end_date",
    ),
    patterns={
        "key": EVENT_KEY_RE,
        "parent_event_key": EVENT_KEY_RE,
        "district_key": DISTRICT_KEY_RE,
    },
    ranges={
        "year": FROM_1992,
        "event_type": NON_NEGATIVE,
        "week": NON_NEGATIVE,
        "playoff_type": NON_NEGATIVE,
        "lat": (-90, 90),
        "lng": (-180, 180),
    },
    references=(
        Reference(("district_key",), "event_districts", ("key",)),
        Reference(("parent_event_key",), "events", ("key",)),
    ),
    season_from="key",
    stored_as="season_events",
)

EVENT_TEAMS = TableSpec(
    name="event_teams",
    ddl="event_key STRING, team_key STRING",
    key=("event_key", "team_key"),
    required=("event_key", "team_key"),
    patterns={"event_key": EVENT_KEY_RE, "team_key": TEAM_KEY_RE},
    references=(
        Reference(("event_key",), "events", ("key",)),
        Reference(("team_key",), "teams", ("key",)),
    ),
    season_from="event_key",
)

MATCHES = TableSpec(
    name="matches",
    ddl=(
        "key STRING, event_key STRING, comp_level STRING, set_number INT, "
        "match_number INT, winning_alliance STRING, time TIMESTAMP, actual_time TIMESTAMP, "
        "predicted_time TIMESTAMP, post_result_time TIMESTAMP"
    ),
    key=("key",),
    required=(
        "key", "event_key", "comp_level", "set_number", "match_number", "winning_alliance",
    ),
    patterns={
        "key": MATCH_KEY_RE,
        "event_key": EVENT_KEY_RE,
        "comp_level": LEVEL_RE,
        "winning_alliance": WINNER_RE,
    },
    ranges={"set_number": POSITIVE, "match_number": POSITIVE},
    references=(Reference(("event_key",), "events", ("key",)),),
    season_from="key",
)

MATCH_ALLIANCES = TableSpec(
    name="match_alliances",
    ddl="match_key STRING, alliance_color STRING, score INT, score_breakdown STRING",
    key=("match_key", "alliance_color"),
    required=("match_key", "alliance_color", "score"),
    patterns={"match_key": MATCH_KEY_RE, "alliance_color": COLOR_RE},
    references=(Reference(("match_key",), "matches", ("key",), same_element=True),),
    season_from="match_key",
)

MATCH_ALLIANCE_TEAMS = TableSpec(
    name="match_alliance_teams",
    ddl=(
        "match_key STRING, alliance_color STRING, team_key STRING, event_key STRING, "
        "is_surrogate BOOLEAN, is_dq BOOLEAN"
    ),
    key=("match_key", "alliance_color", "team_key"),
    required=(
        "match_key", "alliance_color", "team_key", "event_key", "is_surrogate", "is_dq",
    ),
    patterns={
        "match_key": MATCH_KEY_RE,
        "alliance_color": COLOR_RE,
        "team_key": TEAM_KEY_RE,
        "event_key": EVENT_KEY_RE,
    },
    references=(
        Reference(("match_key", "alliance_color"), "match_alliances",
                  ("match_key", "alliance_color"), same_element=True),
        Reference(("event_key", "team_key"), "event_teams", ("event_key", "team_key")),
    ),
    season_from="match_key",
)

RANKING_EVENT_INFOS = TableSpec(
    name="ranking_event_infos",
    ddl=(
        "event_key STRING, extra_stats_info ARRAY<STRUCT<name: STRING, precision: INT>>, "
        "sort_order_info ARRAY<STRUCT<name: STRING, precision: INT>>"
    ),
    key=("event_key",),
    required=("event_key",),
    patterns={"event_key": EVENT_KEY_RE},
    references=(Reference(("event_key",), "events", ("key",)),),
    season_from="event_key",
)

RANKINGS = TableSpec(
    name="rankings",
    ddl=(
        "event_key STRING, team_key STRING, rank INT, matches_played INT, wins INT, "
        "losses INT, ties INT, dq INT, qual_average DOUBLE, extra_stats ARRAY<DOUBLE>, "
        "sort_orders ARRAY<DOUBLE>"
    ),
    key=("event_key", "team_key"),
    required=("event_key", "team_key", "rank", "matches_played", "dq"),
    patterns={"event_key": EVENT_KEY_RE, "team_key": TEAM_KEY_RE},
    ranges={
        "rank": POSITIVE,
        "matches_played": NON_NEGATIVE,
        "wins": NON_NEGATIVE,
        "losses": NON_NEGATIVE,
        "ties": NON_NEGATIVE,
        "dq": NON_NEGATIVE,
    },
    references=(
        Reference(("event_key", "team_key"), "event_teams", ("event_key", "team_key")),
    ),
    season_from="event_key",
)

ALLIANCES = TableSpec(
    name="alliances",
    ddl=(
        "event_key STRING, name STRING, `order` INT, backup_in STRING, backup_out STRING, "
        "status STRING, level STRING, wins INT, losses INT, ties INT, "
        "current_level_wins INT, current_level_losses INT, current_level_ties INT, "
        "playoff_type INT, playoff_average DOUBLE, double_elim_round STRING, "
        "round_robin_rank INT, advanced_to_round_robin_finals BOOLEAN"
    ),
    key=("event_key", "name"),
    required=("event_key", "name"),
    patterns={
        "event_key": EVENT_KEY_RE,
        "backup_in": TEAM_KEY_RE,
        "backup_out": TEAM_KEY_RE,
        "status": ALLIANCE_STATUS_RE,
        "level": LEVEL_RE,
        "double_elim_round": DOUBLE_ELIM_ROUND_RE,
    },
    ranges={
        "order": POSITIVE,
        "round_robin_rank": POSITIVE,
        "wins": NON_NEGATIVE,
        "losses": NON_NEGATIVE,
        "ties": NON_NEGATIVE,
        "current_level_wins": NON_NEGATIVE,
        "current_level_losses": NON_NEGATIVE,
        "current_level_ties": NON_NEGATIVE,
        "playoff_type": NON_NEGATIVE,
    },
    references=(
        Reference(("event_key",), "events", ("key",)),
        Reference(("backup_in",), "teams", ("key",)),
        Reference(("backup_out",), "teams", ("key",)),
    ),
    season_from="event_key",
)

ALLIANCE_TEAMS = TableSpec(
    name="alliance_teams",
    ddl="event_key STRING, alliance_name STRING, team_key STRING, pick_order INT",
    key=("event_key", "alliance_name", "team_key"),
    required=("event_key", "alliance_name", "team_key", "pick_order"),
    patterns={"event_key": EVENT_KEY_RE, "team_key": TEAM_KEY_RE},
    ranges={"pick_order": POSITIVE},
    references=(
        Reference(("event_key", "alliance_name"), "alliances", ("event_key", "name"),
                  same_element=True),
        Reference(("event_key", "team_key"), "event_teams", ("event_key", "team_key")),
    ),
    season_from="event_key",
)

# `fetched_at` records which response the token came from, so that a response landing late
# (older than the stored token) can be ignored by the stream.
ETAGS = TableSpec(
    name="etags",
    ddl="endpoint STRING, etag STRING, fetched_at TIMESTAMP",
    key=("endpoint",),
    required=("endpoint", "etag"),
)

# Load order: every table comes after the tables it refers to.
TABLES: dict[str, TableSpec] = {
    t.name: t
    for t in (
        TEAMS, EVENT_DISTRICTS, EVENTS, EVENT_TEAMS, MATCHES, MATCH_ALLIANCES,
        MATCH_ALLIANCE_TEAMS, RANKING_EVENT_INFOS, RANKINGS, ALLIANCES, ALLIANCE_TEAMS, ETAGS,
    )
}

# Which entity tables each endpoint kind feeds, parents first.
KIND_TABLES = {
    "teams": ("teams",),
    "events": ("event_districts", "events"),
    "event_teams": ("event_teams",),
    "matches": ("matches", "match_alliances", "match_alliance_teams"),
    "rankings": ("ranking_event_infos", "rankings"),
    "alliances": ("alliances", "alliance_teams"),
}
