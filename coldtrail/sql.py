"""Reference SQL (DuckDB dialect) of the jobs whose result plain SQL can state.

Each ``coldtrail/plans/sql/<job>.sql`` computes what the job of the same name returns,
over the dataset tables registered as views under their own names.  The tests compare
each job with its SQL.  ``{readings}`` in a statement stands for the common table
expressions of ``coldtrail/plans/readings.sql``: messages from payload to daily figures.
"""

from __future__ import annotations

from importlib import resources


def with_readings(statement: str) -> str:
    """``statement`` with ``{readings}`` filled in."""
    return statement.replace("{readings}", (resources.files("coldtrail.plans") / "readings.sql").read_text())


def oracle_queries() -> dict[str, str]:
    folder = resources.files("coldtrail.plans") / "sql"
    return {p.name[:-4]: with_readings(p.read_text()) for p in sorted(folder.iterdir(), key=lambda p: p.name)
            if p.name.endswith(".sql")}
