"""Deciding rows in one pass over each document key gives what the join with the openers gives."""

from collections import Counter

from pyspark.sql import functions as F

from ledgerlake import LedgerConfig, build_model
from ledgerlake.operators import lines
from ledgerlake.operators.kpis import kpi_partial_sums
from ledgerlake.sources.extracts import Extracts
from tests import golden

COLUMNS = ["origin", "seq", "kept", "opener_seq", "period_id", "doc_number", "doc_dt", "description", "opener_exported_at"]


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def _model(spark, small_dir):
    return build_model(Extracts.from_dir(spark, small_dir), LedgerConfig(excluded_years=golden.EXCLUDED_YEARS))


def test_one_pass_decides_like_the_join(spark, small_dir):
    rows = _model(spark, small_dir).checked_rows
    # An opener without an export time keeps it empty; a later row's time isn't taken instead.
    rows = rows.withColumn("exported_at", F.when(F.col("seq") % 2 == 0, F.col("exported_at")))
    joined = lines.match_documents(rows, lines.openers(rows)).decided
    decided = lines.decide(rows)
    assert _bag(decided.select(*COLUMNS)) == _bag(joined.select(*COLUMNS))
    assert _bag(lines.decide(rows.unionByName(rows.filter("seq % 3 = 0")), once=True).select(*COLUMNS)) == _bag(decided.select(*COLUMNS))


def test_stored_decisions_take_one_shuffle_of_the_lines(spark, small_dir):
    plan = _model(spark, small_dir).decided()._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan


def test_kpi_sums_join_parties_only_for_filters_that_read_them(spark, small_dir):
    model = _model(spark, small_dir)
    assert "party_extract" not in "".join(model.kpi_sums().inputFiles())
    assert _bag(model.kpi_sums()) == _bag(kpi_partial_sums(model.history_report, model.config))
    config = model.config.with_kpi("revenue.sales", filter="party_category is not null")
    assert _bag(build_model(model.extracts, config).kpi_sums()) == _bag(kpi_partial_sums(model.history_report, config))
