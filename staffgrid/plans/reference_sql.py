"""Reference SQL for the exact reports, checks and analytics.

Each ``sql/<job>.sql`` states, in plain SQL over the tables registered as
views under their own names, what the job of the same name returns. The SQL
is written row by row (joins, then windows and grouping), independently of
the aggregate-first Spark plans, so the two can check each other.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    return (_SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
