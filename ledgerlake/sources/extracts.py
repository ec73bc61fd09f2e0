"""Scans of the five bookkeeping extracts.

Fields are taken by name, as text, with a missing value read as ''. Extra
columns are ignored. Master extracts carry no sequence number, so their
extract order (file, then row position) is captured in the scan itself,
before any shuffle can reorder rows.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.text import as_text


@dataclass(frozen=True)
class Layout:
    """Which text fields an extract contributes to the model."""

    table: str
    fields: tuple[str, ...]
    sequenced: bool = False


JOURNALS = Layout("journal_extract", ("DBID", "HEADING1", "DBTYPE"))
ACCOUNTS = Layout("account_extract", ("AID", "AISTITLE", "LONGHEADING1", "ABALANCE"))
PARTIES = Layout("party_extract", ("CID", "CNAME1", "CCUSTYPE", "CSUPTYPE", "CCUSCAT"))
LEDGER_LINES = Layout(
    "ledger_extract",
    (
        "HYEAR", "HMONTH", "HDBK", "HDOCNO", "HDOCDATE", "HREM",
        "HID", "HCUSSUP", "HAMOUNT", "HSTATUS", "HMATCHNO",
    ),
    sequenced=True,
)
PARTY_LINES = Layout(
    "party_line_extract",
    (
        "HYEAR", "HMONTH", "HDBK", "HDOCNO", "HDOCDATE", "HREMINT",
        "HID", "HAMOUNT", "HSTATUS", "HMATCHNO",
    ),
    sequenced=True,
)
LAYOUTS = (JOURNALS, ACCOUNTS, PARTIES, LEDGER_LINES, PARTY_LINES)


def extract_path(source_dir: str, layout: Layout, fmt: str = "parquet") -> str:
    """Conventional location of an extract inside a source folder."""
    suffix = "parquet" if fmt == "parquet" else "csv"
    return os.path.join(source_dir, f"{layout.table}.{suffix}")


def _raw(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        # Every field is text; doubled quotes escape quotes, quoted fields may span lines.
        return (
            spark.read.option("header", True)
            .option("escape", '"')
            .option("multiLine", True)
            .option("inferSchema", False)
            .csv(path)
        )
    raise ValueError(f"unsupported extract format: {fmt}")


def _file_order(fmt: str) -> list[Column]:
    """Columns that restore extract order: the file, the split inside it, the row in the split."""
    if fmt == "parquet":
        block = F.lit(0).cast("bigint")
        position = F.col("_metadata.row_index")
    else:
        # A CSV split starts at a byte offset; generated ids grow within a split.
        block = F.col("_metadata.file_block_start")
        position = F.monotonically_increasing_id()
    return [
        F.col("_metadata.file_path").alias("src_file"),
        block.cast("bigint").alias("src_block"),
        position.cast("bigint").alias("src_row"),
    ]


def _with_positions(raw: DataFrame) -> DataFrame:
    """Add ``seq``, numbering the rows from 1 by file and place: sizes of earlier splits and the row's place in its own."""
    placed = raw.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    )
    splits = placed.groupBy("_file", "_block").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    before = splits.select("_file", "_block", "_first", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    seq = F.col("_before") + F.col("_row") - F.col("_first") + 1
    return placed.join(before, ["_file", "_block"]).select(*raw.columns, seq.alias("seq"))


def read_extract(
    spark: SparkSession,
    path: str,
    layout: Layout,
    fmt: str = "parquet",
    *,
    with_order: bool = False,
    with_export_time: bool = False,
) -> DataFrame:
    """Read one extract by column name as text.

    Line extracts keep their ``seq``, or get the row's position in the extract where
    they have none; ``exported_at`` may be missing too. With
    ``with_order`` the scan adds ``src_file``, ``src_block`` and ``src_row`` so that
    "last row wins" rules can be applied to master extracts.
    """
    raw = _raw(spark, path, fmt)
    cols: list[Column] = []
    if layout.sequenced:
        if "seq" not in raw.columns:
            raw = _with_positions(raw)
        cols.append(F.col("seq").cast("bigint").alias("seq"))
        if with_export_time and "exported_at" in raw.columns:
            cols.append(F.col("exported_at").cast("timestamp").alias("exported_at"))
    cols.extend(as_text(name).alias(name) for name in layout.fields)
    if with_order:
        cols.extend(_file_order(fmt))
        # The id as exported, NULL kept, for the primary-key check.
        cols.append(F.col(layout.fields[0]).cast("string").alias("raw_key"))
    return raw.select(*cols)


@dataclass(frozen=True)
class Extracts:
    """The five extracts of one export, as lazily scanned DataFrames."""

    journals: DataFrame
    accounts: DataFrame
    parties: DataFrame
    ledger: DataFrame
    party_lines: DataFrame

    @classmethod
    def from_dir(cls, spark: SparkSession, source_dir: str, fmt: str = "parquet") -> "Extracts":
        """Scan the extracts stored as ``<table>.<fmt>`` inside ``source_dir``."""

        def scan(layout: Layout) -> DataFrame:
            return read_extract(
                spark,
                extract_path(source_dir, layout, fmt),
                layout,
                fmt,
                with_order=not layout.sequenced,
                with_export_time=layout.sequenced,
            )

        return cls(
            journals=scan(JOURNALS),
            accounts=scan(ACCOUNTS),
            parties=scan(PARTIES),
            ledger=scan(LEDGER_LINES),
            party_lines=scan(PARTY_LINES),
        )

    def with_lines(self, ledger: DataFrame, party_lines: DataFrame) -> "Extracts":
        """The same master lists with other line extracts."""
        return Extracts(self.journals, self.accounts, self.parties, ledger, party_lines)


def scan_lines(spark: SparkSession, path: str, layout: Layout, fmt: str = "parquet") -> DataFrame:
    """A line extract as text fields plus ``seq``, every row kept, in file order."""
    fields = read_extract(spark, path, layout, fmt)
    return fields.select("seq", *layout.fields)


def load_counts(extracts: Extracts) -> DataFrame:
    """Rows read per extract, counting repeats, excluded years and invalid rows; an empty extract has 0."""
    tagged = [
        (JOURNALS.table, extracts.journals),
        (ACCOUNTS.table, extracts.accounts),
        (PARTIES.table, extracts.parties),
        (LEDGER_LINES.table, extracts.ledger),
        (PARTY_LINES.table, extracts.party_lines),
    ]
    rows = F.count(F.lit(1)).cast("bigint").alias("rows")
    parts = [df.agg(rows).select(F.lit(name).alias("extract"), "rows") for name, df in tagged]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union
