"""Gap-free sequential ids without a global sort or a single-partition window.

Rows are numbered in the order of ``(major, minor)``, where ``minor`` is a
bigint that is unique within each ``major`` value (an extract's ``seq``, a
period id). The minor value is cut into fixed-width ranges ("buckets"):
each bucket is counted, the small table of counts gets running offsets,
and rows are numbered inside their bucket. Work per task is bounded by the
bucket width, whatever the data size, and the only single-partition step
runs over one row per bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Width of a bucket of minor values: at most 2^16 rows are sorted per bucket. There are
# then many more buckets than tasks, so tasks get like shares of the rows.
BUCKET_BITS = 16


def sequential_ids(df: DataFrame, major: str, minor: str, id_col: str = "id") -> DataFrame:
    """Add ``id_col`` numbering rows 1, 2, ... by ``(major, minor)``."""
    bucketed = df.withColumn("_id_bucket", F.shiftright(F.col(minor), BUCKET_BITS))
    counts = bucketed.groupBy(major, "_id_bucket").agg(F.count(F.lit(1)).alias("_id_rows"))
    before = Window.orderBy(major, "_id_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        major,
        "_id_bucket",
        F.coalesce(F.sum("_id_rows").over(before), F.lit(0)).alias("_id_offset"),
    )
    within = Window.partitionBy(major, "_id_bucket").orderBy(minor)
    return (
        bucketed.join(offsets, [major, "_id_bucket"], "inner")
        .withColumn(id_col, (F.col("_id_offset") + F.row_number().over(within)).cast("bigint"))
        .drop("_id_bucket", "_id_offset")
    )
