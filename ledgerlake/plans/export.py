"""Export of reports as folders partitioned by fiscal year, for outside SQL clients.

Each report has one fixed folder under the export's root. All reports are first
written in full elsewhere and then take their places, so a failed export changes
nothing. What they replace is kept under ``replaced`` until somebody removes it.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.plans.storage import TableStore

# Files that one task may have open at a time; with more years than this, Spark sorts the rest of its rows.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def _years_side_by_side(spark: SparkSession):
    """Let each task keep a file open for every year, so that it needn't sort whole report rows by year."""
    earlier = spark.conf.get(OPEN_FILES, "0")
    if int(earlier) <= 0:
        spark.conf.set(OPEN_FILES, "20")
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES, earlier)


def export_reports(spark: SparkSession, root: str, reports: dict[str, DataFrame]) -> dict[str, str]:
    """Write each report partitioned by ``period_year``; returns the folder of each."""
    store = TableStore(spark, root)
    with _years_side_by_side(spark):
        finished = {name: store.write_table(df, name, "period_year") for name, df in reports.items()}
    folders = {name: f"{store.root}/{name}" for name in reports}
    for name, folder in folders.items():
        store.replace_folder(finished[name], folder)
    return folders


def exported_partition_counts(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """Rows per written partition, read back from the exported folders."""
    parts = []
    for name, folder in sorted(folders.items()):
        parts.append(
            spark.read.parquet(folder)
            .groupBy(F.col("period_year").cast("int").alias("period_year"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
            .select(F.lit(name).alias("report"), "period_year", "rows")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
