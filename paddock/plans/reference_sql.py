"""Reference SQL for DuckDB that states what a query returns, used to test the Spark jobs.

Each ``<query>.sql`` file beside the plan modules reads the raw feed tables as views
named after the feeds (circuits, races, constructors, drivers, results, lap_times,
pit_stops, qualifying).
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def load_reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
