"""Jobs over the project's tables: each takes a session and a data folder.

The ``sql`` folder beside these modules holds, for jobs whose result plain SQL
can state, an independent DuckDB formulation of the same result over the same
tables. The test suite runs both and compares them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def check_sql(name: str) -> str:
    """The DuckDB statement that states what job ``name`` returns."""
    return (SQL_DIR / f"{name}.sql").read_text()


def check_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
