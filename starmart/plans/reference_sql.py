"""Reference SQL for the warehouse queries, used to test the Spark plans.

Each ``sql/<query>.sql`` file states in plain SQL (DuckDB dialect) what the
query of the same name returns, over the six raw extracts registered as views
under their extract names (some also read the sales deliveries or events).  ``star_schema.sql`` rebuilds silver, gold and both
reports as common table expressions, and every query file is appended to it.
A query file may start with its own common table expressions, followed by a
``-- query`` line.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_PRELUDE = "star_schema"
_QUERY_MARK = "-- query\n"


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != _PRELUDE)


def reference_sql(name: str) -> str:
    """The full reference statement of query ``name``."""
    prelude = (SQL_DIR / f"{_PRELUDE}.sql").read_text().strip()
    text = (SQL_DIR / f"{name}.sql").read_text()
    if _QUERY_MARK in text:
        extra, body = text.split(_QUERY_MARK, 1)
        return f"WITH {prelude},\n{extra.strip()}\n{body.strip()}"
    return f"WITH {prelude}\n{text.strip()}"
