"""Plain-SQL statements of what some jobs return, for cross-checking.

Each ``<job>.sql`` file beside the job modules states the job's result as
standard SQL over the tables registered as views under their own names (it
runs on DuckDB).  Tests compare the Spark job with it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def sql_text(job: str) -> str:
    """The SQL statement for ``job``."""
    return (_HERE / f"{job}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Jobs that have a SQL statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
