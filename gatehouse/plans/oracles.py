"""Reference SQL (DuckDB dialect, input tables registered as views by name) for jobs
whose result plain SQL can state. Tests compare each job with its SQL."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """Job name -> SQL text, one ``<name>.sql`` file per job."""
    if not SQL_DIR.is_dir():
        return {}
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
