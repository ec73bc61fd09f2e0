"""Reports are exported by year without sorting their rows."""

import os
import uuid

from ledgerlake.plans import export
from ledgerlake.plans.storage import TableStore


def test_rows_are_not_sorted_by_year(spark, scratch_dir, monkeypatch):
    root = os.path.join(scratch_dir, "export-" + uuid.uuid4().hex[:8])
    open_files = []
    write = TableStore.write_table
    monkeypatch.setattr(TableStore, "write_table", lambda *a: open_files.append(int(spark.conf.get(export.OPEN_FILES))) or write(*a))
    before = spark.conf.get(export.OPEN_FILES)
    rows = spark.range(100).selectExpr("id", "cast(2020 + id % 4 as int) as period_year")
    folders = export.export_reports(spark, root, {"history": rows})
    assert open_files[0] >= 4 and spark.conf.get(export.OPEN_FILES) == before
    assert {r.period_year: r.rows for r in export.exported_partition_counts(spark, folders).collect()} == dict.fromkeys(range(2020, 2024), 25)
