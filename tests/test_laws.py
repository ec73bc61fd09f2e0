"""Invariants that tie reports together, on the smallest test tables."""

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import runs
from tests.compare import data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def _map(df, key, value):
    return {tuple(r[k] for k in key): r[value] for r in df.collect()}


def test_net_profit_equals_monthly_profit_and_loss(spark, folder):
    monthly = _map(runs.monthly_profit_loss(spark, folder), ["period_id"], "net")
    kpi = _map(runs.kpi_profit_net(spark, folder), ["period_id"], "value")
    assert monthly.keys() == kpi.keys()
    assert all(monthly[k] == kpi[k] for k in monthly)
    cost = _map(runs.monthly_profit_loss(spark, folder), ["period_id"], "cost")
    for k, v in _map(runs.kpi_cost_total(spark, folder), ["period_id"], "value").items():
        assert cost[k] == v


def test_trial_balance_matches_unbalanced_documents(spark, folder):
    yearly = runs.annual_trial_balance(spark, folder).groupBy("period_year").agg(F.sum("debit_credit").alias("s"))
    diffs = (
        runs.unbalanced_documents(spark, folder)
        .groupBy(F.floor(F.col("period_id") / 100).cast("int").alias("period_year"))
        .agg(F.sum("difference").alias("s"))
    )
    got = _map(yearly, ["period_year"], "s")
    want = _map(diffs, ["period_year"], "s")
    for year, total in got.items():
        assert total == want.get(year, Decimal("0"))


def test_year_to_date_and_quarters_add_up_to_the_year(spark, folder):
    annual = _map(runs.annual_trial_balance(spark, folder), ["period_year", "account_id"], "debit_credit")
    ytd = runs.account_ytd_balance(spark, folder).withColumn("y", F.floor(F.col("period_id") / 100).cast("int"))
    last = ytd.groupBy("y", "account_id").agg(F.max_by("ytd_debit_credit", "period_id").alias("v"))
    assert _map(last, ["y", "account_id"], "v") == annual
    quarters = runs.quarterly_account_totals(spark, folder).groupBy("period_year", "account_id").agg(
        F.sum("debit_credit").alias("v")
    )
    assert _map(quarters, ["period_year", "account_id"], "v") == annual


def test_class_rollup_keeps_the_totals(spark, folder):
    balance = runs.balance_report(spark, folder).groupBy("period_id").agg(F.sum("debit").alias("d"))
    want = _map(balance, ["period_id"], "d")
    rolled = runs.balance_by_class(spark, folder).groupBy("period_id", "class_level").agg(F.sum("debit").alias("d"))
    for (period, _level), total in _map(rolled, ["period_id", "class_level"], "d").items():
        assert total == want[(period,)]


def test_ageing_adds_up_to_open_items(spark, folder):
    # Every open item of the test data is dated on or before the reporting date.
    ageing = runs.open_items_ageing(spark, folder).groupBy("party_id").agg(
        F.sum("open_balance").alias("b"), F.sum("open_lines").alias("n")
    )
    open_items = runs.open_items_by_party(spark, folder)
    assert _map(ageing, ["party_id"], "b") == _map(open_items, ["party_id"], "open_balance")
    assert _map(ageing, ["party_id"], "n") == _map(open_items, ["party_id"], "open_lines")


def test_profit_loss_by_class_adds_up_to_monthly(spark, folder):
    by_class = runs.profit_loss_by_class(spark, folder).groupBy("period_year").agg(F.sum("net").alias("n"))
    monthly = runs.monthly_profit_loss(spark, folder).groupBy(
        F.floor(F.col("period_id") / 100).cast("int").alias("period_year")
    ).agg(F.sum("net").alias("n"))
    assert _map(by_class, ["period_year"], "n") == _map(monthly, ["period_year"], "n")


def test_results_do_not_depend_on_partitioning(spark, folder):
    def bag(df):
        return Counter(tuple(r) for r in df.collect())

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = (bag(runs.history_table(spark, folder)), bag(runs.kpi_calculation(spark, folder)))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = (bag(runs.history_table(spark, folder)), bag(runs.kpi_calculation(spark, folder)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
