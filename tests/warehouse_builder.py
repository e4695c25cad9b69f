"""A small stored warehouse for tests: one event live in early March 2026, six teams on its
roster, every other table empty.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import uuid

from pitwall.schemas import TABLES
from pitwall.session import new_work_dir
from pitwall.sources.tables import Warehouse

EVENT = "2026abc"
TEAMS = [f"frc{n}" for n in range(1, 7)]


def seed(spark) -> Warehouse:
    wh = Warehouse(spark, new_work_dir(spark, f"stream-{uuid.uuid4().hex[:6]}"))
    t0 = dt.datetime(2026, 1, 1)
    ev = {c: None for c in TABLES["events"].columns}
    ev.update(key=EVENT, name="Made-up Event", event_code="abc", event_type=0,
              event_type_string="Regional", year=2026, start_date=dt.date(2026, 3, 1),
              end_date=dt.date(2026, 3, 3), created_at=t0, updated_at=t0)
    wh.replace("events", spark.createDataFrame([ev], TABLES["events"].stored_schema))
    teams = [dict({c: None for c in TABLES["teams"].columns}, key=k, team_number=int(k[3:]),
                  nickname=k, name=k, created_at=t0, updated_at=t0) for k in TEAMS]
    wh.replace("teams", spark.createDataFrame(teams, TABLES["teams"].stored_schema))
    roster = [(EVENT, k, t0, t0) for k in TEAMS]
    wh.replace("event_teams", spark.createDataFrame(roster, TABLES["event_teams"].stored_schema))
    for t in TABLES:
        if t not in ("events", "teams", "event_teams"):
            wh.replace(t, spark.createDataFrame([], TABLES[t].stored_schema))
    return wh


