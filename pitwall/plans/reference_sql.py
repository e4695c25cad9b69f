"""Reference SQL (DuckDB dialect) stating what several queries return.

Each `sql/<query>.sql` file computes the rows of the query of the same name straight from
the flat tables, registered as views under their names (the stored events table as
`season_events`, the stored districts as `districts`).  The tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL text."""
    folder = resources.files("pitwall.plans") / "sql"
    return {
        f.name.removesuffix(".sql"): f.read_text()
        for f in sorted(folder.iterdir(), key=lambda p: p.name)
        if f.name.endswith(".sql")
    }
