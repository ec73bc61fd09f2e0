"""Bag comparison of a Spark result with a DuckDB reference statement."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb  # reference engine for tests

EXTRACT_TABLES = ("journal_extract", "account_extract", "party_extract", "ledger_extract", "party_line_extract")


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


def duckdb_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for table in EXTRACT_TABLES:
        path = os.path.join(source_dir, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return ("d", v.normalize() if v == v else v)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, dt.date):
        return ("t", dt.datetime(v.year, v.month, v.day))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("d", Decimal(v).normalize())
    return ("s", v)


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, sql: str, source_dir: str, max_show: int = 5) -> None:
    """Assert the Spark result equals the reference as a bag, with the same column names."""
    ref_cols, ref_rows = duckdb_rows(sql, source_dir)
    assert spark_df.columns == ref_cols, f"columns differ:\n{spark_df.columns}\n{ref_cols}"
    got = bag(tuple(r) for r in spark_df.collect())
    want = bag(ref_rows)
    if got != want:
        extra = list((got - want).elements())[:max_show]
        missing = list((want - got).elements())[:max_show]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())} expected\n"
            f"unexpected: {extra}\nmissing: {missing}"
        )
