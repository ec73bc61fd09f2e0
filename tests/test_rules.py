"""Rules at the edge of what a field or a sum can hold."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions.ledger import safe_ratio
from ledgerlake.functions.text import is_amount, is_date, is_int32, is_year
from ledgerlake.plans.runs import journal_table
from ledgerlake.plans.storage import TableStore, work_root
from ledgerlake.sources.extracts import Extracts, load_counts


def test_line_break_is_no_part_of_a_value(spark):
    rows = [("2023", "1.50", "2023-7-5"), ("2023\n", "1.50\n", "2023-7-5\n"), ("21474837", "1.", "2023-02-30")]
    table = spark.createDataFrame(rows, "n string, a string, d string")
    got = table.select(is_year(F.col("n")), is_amount(F.col("a")), is_date(F.col("d")), is_int32(F.col("n"))).collect()
    assert [tuple(r) for r in got] == [(True, True, True, True), (False, False, False, False), (False, False, False, True)]


def test_ratio_of_large_sums(spark):
    table = spark.sql("select 30000000000000000.00bd n, 20000000000000000.00bd d")
    assert table.select(safe_ratio(F.col("n"), F.col("d"), 100)).first()[0] == Decimal("150.0000")


def test_empty_extract_is_counted(spark, small_dir):
    full = Extracts.from_dir(spark, small_dir)
    counts = {r.extract: r.rows for r in load_counts(full.with_lines(full.ledger.limit(0), full.party_lines)).collect()}
    assert len(counts) == 5 and counts["ledger_extract"] == 0 and counts["party_line_extract"] > 0


def test_table_runs_store_their_table(spark, small_dir):
    returned = sorted(journal_table(spark, small_dir).collect())
    journal_table(spark, small_dir)
    store = TableStore(spark, work_root(spark, "tables/journal"))
    assert sorted(store.read_table(store.current(), "journal").collect()) == returned
