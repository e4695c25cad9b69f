"""Builds small landed feeds for tests.  Every value produced here is made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pitwall.schemas import RESPONSES_DDL

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)
# Stamps of stored rows.
CREATED = dt.datetime(2026, 1, 1)


def at(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def response(endpoint, body, minute=0, etag=None, status=200, raw=False):
    """One feed row; `body` is JSON-encoded unless `raw` (then it is used as text)."""
    text = body if raw else (None if body is None and status != 200 else json.dumps(body))
    return (endpoint, status, etag, text, at(minute), at(minute + 1))


def feed(spark, rows):
    return spark.createDataFrame(rows, RESPONSES_DDL)


def team(number, **extra):
    row = {"key": f"frc{number}", "team_number": number, "nickname": f"Team {number}",
           "name": f"Made-up School {number}", "rookie_year": 2010}
    row.update(extra)
    return row


def side(score, keys, surrogates=(), dqs=()):
    return {"score": score, "team_keys": list(keys),
            "surrogate_team_keys": None if surrogates is None else list(surrogates),
            "dq_team_keys": list(dqs)}


def match(event, n, red, blue, **extra):
    row = {"key": f"{event}_qm{n}", "comp_level": "qm", "set_number": 1, "match_number": n,
           "alliances": {"red": red, "blue": blue}, "winning_alliance": "red",
           "event_key": event, "time": 1709999999, "actual_time": None,
           "predicted_time": None, "post_result_time": None, "score_breakdown": None}
    row.update(extra)
    return row


def event(key, start, end, **extra):
    row = {"key": key, "name": f"Made-up Event {key}", "event_code": key[4:], "event_type": 0,
           "district": None, "year": int(key[:4]), "start_date": start, "end_date": end,
           "event_type_string": "Regional", "timezone": None}
    row.update(extra)
    return row
