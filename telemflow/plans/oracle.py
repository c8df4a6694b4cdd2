"""Reference SQL for DuckDB: what a query returns, stated over the raw tables.

Each ``sql/<query>.sql`` file states one query's result over the tables registered as
views under their own names. They serve as independent checks of the Spark jobs; jobs
whose results SQL cannot state (Avro decoding, streams with state) have none.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """``{query name: DuckDB SQL}`` for every query with a SQL statement of its result."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
