"""Scalar column functions.

Every function returns a Spark `Column` built from built-in expressions, so it stays inside
whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitwall.schemas import ENDPOINT_TEMPLATES

# Team numbers 9970-9999 (inclusive) are reserved and never loaded.
EXCLUDED_TEAM_NUMBERS = (9970, 9999)
# Event types that are not competitions: -1 unlabeled, 7 preseason, 99 offseason, 100 unknown.
EXCLUDED_EVENT_TYPES = (-1, 7, 99, 100)
# Event keys that are never loaded.
EXCLUDED_EVENT_KEYS = ("2020cmptx", "2020cmpmi", "2020award")
# Event names containing this text (case-sensitive) are dropped.
CANCELLED_MARK = "Cancelled"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def team_number_from_key(key: str | Column) -> Column:
    """The integer after `frc` when the whole key is `frc` plus ASCII digits, else null.

    Numbers that do not fit in 32 bits give null as well.
    """
    k = _col(key)
    digits = F.regexp_extract(k, r"^frc([0-9]+)\z", 1)
    return F.when(digits != "", digits.try_cast("int"))


def alliance_order(name: str | Column) -> Column:
    """The integer of a name that is exactly `Alliance <digits>`, else null."""
    n = _col(name)
    digits = F.regexp_extract(n, r"^Alliance ([0-9]+)\z", 1)
    return F.when(digits != "", digits.try_cast("int"))


_KIND_PATTERNS = [
    (kind, "^" + template.replace("{}", "([^/]+)") + r"\z")
    for kind, template in ENDPOINT_TEMPLATES.items()
]


def endpoint_kind(endpoint: str | Column) -> Column:
    """Kind of an endpoint path (teams, events, event_teams, ...), or null for no template."""
    e = _col(endpoint)
    out = None
    for kind, pattern in _KIND_PATTERNS:
        cond = e.rlike(pattern)
        out = F.when(cond, F.lit(kind)) if out is None else out.when(cond, F.lit(kind))
    return out


def endpoint_param(endpoint: str | Column) -> Column:
    """The page, year or event key in an endpoint path, or null for no template."""
    e = _col(endpoint)
    out = None
    for _, pattern in _KIND_PATTERNS:
        cond = e.rlike(pattern)
        val = F.regexp_extract(e, pattern, 1)
        out = F.when(cond, val) if out is None else out.when(cond, val)
    return out


def endpoint_pattern(kind: str) -> str:
    """SQL LIKE pattern of an endpoint family, placeholders as `%`."""
    return ENDPOINT_TEMPLATES[kind].replace("{}", "%")


def parse_date(text: str | Column) -> Column:
    """Parse `yyyy-MM-dd`; text that is not a calendar date gives null."""
    t = _col(text)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(t, "yyyy-MM-dd"))


def epoch_to_timestamp(seconds: str | Column) -> Column:
    """Epoch seconds to a UTC instant; null stays null."""
    return F.timestamp_seconds(_col(seconds))


def is_member(key: str | Column, members: str | Column) -> Column:
    """True when `key` is listed in `members`; a null list or a null key gives false."""
    return F.coalesce(F.array_contains(_col(members), _col(key)), F.lit(False))


def side_breakdown(breakdown: str | Column, side: str | Column) -> Column:
    """The red or blue member of a score breakdown JSON object, as JSON text.

    Null, `{}` or a missing side give null.
    """
    b = _col(breakdown)
    if isinstance(side, str):
        return F.get_json_object(b, f"$.{side}")
    return F.when(side == "red", F.get_json_object(b, "$.red")).when(
        side == "blue", F.get_json_object(b, "$.blue")
    )


def utc_date(instant: Column) -> Column:
    """Calendar date of `instant` in UTC, whatever the session time zone is."""
    days = F.floor(F.unix_micros(instant) / F.lit(86_400_000_000))
    return F.date_from_unix_date(days.cast("int"))


def local_date(instant: Column, zone: str | Column) -> Column:
    """Calendar date of `instant` in an IANA zone; a null or empty zone means UTC."""
    z = F.coalesce(F.nullif(_col(zone), F.lit("")), F.lit("UTC"))
    return utc_date(F.from_utc_timestamp(instant, z))


def event_is_active(
    as_of: Column, start_date: str | Column, end_date: str | Column, zone: str | Column
) -> Column:
    """True when the local date of `as_of` lies within the event dates widened by a day."""
    d = local_date(as_of, zone)
    return d.between(F.date_sub(_col(start_date), 1), F.date_add(_col(end_date), 1))


def season_of(key: str | Column) -> Column:
    """Season (year) of an event or match key: its first four characters."""
    return F.substring(_col(key), 1, 4).try_cast("int")


def excluded_team_number(number: str | Column) -> Column:
    """True for numbers in the reserved band; null for a null number."""
    lo, hi = EXCLUDED_TEAM_NUMBERS
    return _col(number).between(lo, hi)


def keep_team_number(number: str | Column) -> Column:
    """Keep predicate for team numbers: not null and outside the reserved band."""
    n = _col(number)
    return n.isNotNull() & ~excluded_team_number(n)


def keep_team_key(key: str | Column) -> Column:
    """Keep predicate for team keys: `frc<digits>`, fits 32 bits, outside the band.

    A null predicate (bad key) is turned into false so the row goes.
    """
    return F.coalesce(keep_team_number(team_number_from_key(key)), F.lit(False))


def keep_event_type(event_type: str | Column) -> Column:
    """Keep predicate for event types: not null and not a non-competition type."""
    t = _col(event_type)
    return t.isNotNull() & ~t.isin(*EXCLUDED_EVENT_TYPES)


def keep_event_key(key: str | Column) -> Column:
    """Keep predicate for event keys: not null and not one of the fixed exclusions."""
    k = _col(key)
    return k.isNotNull() & ~k.isin(*EXCLUDED_EVENT_KEYS)


def keep_not_cancelled(name: str | Column) -> Column:
    """Keep predicate for event names: not null and not marked cancelled (case-sensitive)."""
    n = _col(name)
    return n.isNotNull() & ~n.contains(CANCELLED_MARK)
