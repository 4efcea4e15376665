"""Reference SQL for the report queries, one ``.sql`` file per query in ``plans/sql``.

Each file states in plain DuckDB/ANSI SQL, over the views ``gas_bills``,
``field_activities`` and ``activity_entries``, what its query returns. The
SQL joins pairs the plain way, so comparing it with the Spark jobs, which
aggregate before joining, tests that rewrite.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every query that has one."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
