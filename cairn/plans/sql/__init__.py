"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<job>.sql`` file is a plain statement over the landed tables
registered as views under their own names.  The test suite runs it with
DuckDB on small tables and compares the rows with the Spark job's output.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str | None:
    path = _HERE / f"{name}.sql"
    return path.read_text() if path.exists() else None


def all_reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
