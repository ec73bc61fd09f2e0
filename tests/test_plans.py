"""Plan checks: built-in expressions only, no pairwise joins, pruned scans."""

import pytest

from ledgerlake.plans import runs
from tests.compare import data_dir

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas")

QUERIES = [
    "history_report", "history_table", "document_table", "balance_report", "kpi_calculation",
    "customer_statement", "daily_bank_balance", "top_customers_by_revenue", "quarantined_lines",
    "journal_period_activity", "balance_prior_year_full", "subledger_reconciliation",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_or_pairwise_operators(spark, name):
    plan = _plan(getattr(runs, name)(spark, data_dir("sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} uses {op}"


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(runs.account_totals(spark, data_dir("sf0.001")))
    assert "HREMINT" not in plan
    assert "exported_at" not in plan
