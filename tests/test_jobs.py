"""The import job, its restart, year replacement and report export on the made-up ledger."""

import os
from collections import Counter
import uuid

import pytest

from ledgerlake import Extracts, LedgerConfig, build_model
from ledgerlake.operators import kpis
from ledgerlake.operators.reports import account_totals
from ledgerlake.plans.export import export_reports, exported_partition_counts
from tests import golden

CONFIG = LedgerConfig(excluded_years=golden.EXCLUDED_YEARS)


@pytest.fixture(scope="module")
def source(scratch_dir):
    return golden.write_csv_extracts(os.path.join(scratch_dir, "jobs-src"))


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _kpi_values(df):
    return _rows(df.select("kpi_id", "period_id", "value"))


def _new_root(scratch_dir):
    return os.path.join(scratch_dir, "store-" + uuid.uuid4().hex[:8])


class _Stop(Exception):
    pass


def test_report_export_round_trip(spark, source, scratch_dir):
    model = build_model(Extracts.from_dir(spark, source, "csv"), CONFIG)
    root = _new_root(scratch_dir)
    reports = {"history": model.history_report, "balance": model.balance_report}
    export_reports(spark, root, {"history": model.history_report.limit(3), "balance": model.balance_report})
    for _ in range(2):  # later exports take the place of earlier ones
        folders = export_reports(spark, root, reports)
        assert folders == {name: f"{root}/{name}" for name in reports}
        counts = {(r.report, r.period_year): r.rows for r in exported_partition_counts(spark, folders).collect()}
        assert sum(v for (rep, _), v in counts.items() if rep == "history") == model.history_report.count()
        back = spark.read.parquet(f"{root}/history").select(*model.history_report.columns)
        assert _rows(back) == _rows(model.history_report)
        assert set(y for _, y in counts) == {2022, 2023}
