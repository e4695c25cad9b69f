"""A compacted feed yields the same tables as the whole one.  All responses are made up."""

from __future__ import annotations

from feed_builder import at, match, response, side, team
from pitwall.operators.changes import changed_responses
from pitwall.schemas import TABLES
from pitwall.sources.feed import read_responses

MATCHES = "/event/2026abc/matches"


def stored_nothing(spark):
    return lambda table: spark.createDataFrame([], TABLES[table].stored_schema)


def landed():
    one, two = (match("2026abc", n, side(n, ["frc1"]), side(9, ["frc2"])) for n in (1, 2))
    return [
        response("/teams/0", [team(1), team(2)], 0, "A"),
        response("/teams/0", [team(1, nickname="New")], 1, "B"),  # still lists no frc2
        response("/teams/0", [team(1, nickname="New")], 1, "B"),
        response("/teams/0", [team(1, nickname="Newest")], 2, None),
        response("/teams/0", '[{"key": "frc', 3, "C", raw=True),
        response("/teams/1", None, 4, "D", status=304),
        response(MATCHES, [one], 0, "E"),
        response(MATCHES, [one, two], 1, "F"),
        response("/event/2026abc/alliances", [], 5, "G"),
    ]


def test_changed_responses_keep_one_of_equal_copies(spark, folder):
    path = folder(landed())
    ok = read_responses(spark, f"{path}/responses.parquet").filter("status = 200")
    changed = changed_responses(ok, stored_nothing(spark)("etags"))
    assert changed.columns == ok.columns
    assert changed.count() == 8 - 1
    assert changed.exceptAll(ok).isEmpty()
