"""Journal, account and party dimensions from the master extracts.

An id listed more than once keeps its last row in extract order (file, then
row position). The choice is a grouped ``max_by``, which Spark combines
map-side, so a hot id never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Header flag values accepted as true, case-sensitive; 'TRUE' is not among them.
HEADER_TRUE_VALUES = ("true", "True", "1")


def _last_in_extract_order(df: DataFrame, key: str, values: list[Column]) -> DataFrame:
    order = F.struct("src_file", "src_block", "src_row")
    chosen = F.max_by(F.struct(*values), order).alias("_last")
    return df.groupBy(key).agg(chosen).select(F.col(key).alias("id"), "_last.*")


def journals(raw: DataFrame) -> DataFrame:
    """Journal table: id, name, category."""
    return _last_in_extract_order(
        raw,
        "DBID",
        [F.col("HEADING1").alias("name"), F.col("DBTYPE").alias("category")],
    )


def accounts(raw: DataFrame) -> DataFrame:
    """Account table: id, header, level (always NULL), name, category."""
    return _last_in_extract_order(
        raw,
        "AID",
        [
            F.col("AISTITLE").isin(*HEADER_TRUE_VALUES).alias("header"),
            F.lit(None).cast("smallint").alias("level"),
            F.col("LONGHEADING1").alias("name"),
            F.col("ABALANCE").alias("category"),
        ],
    )


def parties(raw: DataFrame) -> DataFrame:
    """Party table: id, name, customer, supplier, category.

    A party is a customer only for CCUSTYPE exactly 'C' and a supplier only for
    CSUPTYPE exactly 'S'; both may hold.
    """
    return _last_in_extract_order(
        raw,
        "CID",
        [
            F.col("CNAME1").alias("name"),
            (F.col("CCUSTYPE") == "C").alias("customer"),
            (F.col("CSUPTYPE") == "S").alias("supplier"),
            F.col("CCUSCAT").alias("category"),
        ],
    )
