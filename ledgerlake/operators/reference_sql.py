"""Reference SQL (DuckDB dialect) stating what each report returns, for tests.

Each ``sql/<name>.sql`` file holds the final SELECT of one report; it runs
after the shared CTE chain of ``sql/ledger_model.sql``, which restates the
import rules row by row. The statements expect the five extracts as views
under their table names and use the standard run's parameters.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
MODEL_PREFIX = "ledger_model"


def reference_names() -> list[str]:
    """Names of the reports that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != MODEL_PREFIX)


def reference_sql(name: str) -> str:
    """The full DuckDB statement for one report."""
    prefix = (SQL_DIR / f"{MODEL_PREFIX}.sql").read_text()
    body = (SQL_DIR / f"{name}.sql").read_text()
    return prefix + "\n" + body
