"""DuckDB SQL stating what some jobs return, kept beside the jobs in
``plans/sql/<job>.sql``.  Tests run each statement over the same tables
(registered as views under their names) and compare it with the job."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every job that has a statement."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
