"""CSV texts against Python's own reader, and an import from them against one from tables."""

import csv
import io
import os
import random
import uuid
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerlake import LedgerConfig
from ledgerlake.plans import runs
from ledgerlake.sources.extracts import LAYOUTS
from tests import golden
from tests.compare import data_dir

CONFIG = LedgerConfig(excluded_years=golden.EXCLUDED_YEARS)


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def split_files(folder, spark):
    """The golden extracts as files of at most three records, with columns in another order in every second file."""
    out, number = [], 0
    for layout in LAYOUTS:
        with open(os.path.join(folder, f"{layout.table}.csv"), encoding="utf-8", newline="") as handle:
            header, *rows = list(csv.reader(handle))
        keep = [i for i, name in enumerate(header) if name not in ("seq", "exported_at")]
        for first in range(0, len(rows), 3):
            order = keep if number % 2 else keep[::-1]
            text = io.StringIO(newline="")
            csv.writer(text, lineterminator="\r\n" if number % 3 else "\n").writerows([[row[i] for i in order] for row in [header, *rows[first: first + 3]]])
            out.append((number, layout.table, text.getvalue()))
            number += 1
    random.Random(1).shuffle(out)
    return spark.createDataFrame(out, "file_id long, extract string, content string")


def test_same_records_as_tables(spark, scratch_dir):
    """The CSV files of the test data give what their records give as extract tables."""
    source = data_dir("sf0.001")
    folder = os.path.join(scratch_dir, "tables-" + uuid.uuid4().hex[:8])
    os.makedirs(folder)
    files = spark.read.parquet(f"{source}/csv_export.parquet").orderBy("file_id").collect()
    for layout in LAYOUTS:
        rows = [r for f in files if f["extract"] == layout.table for r in csv.DictReader(io.StringIO(f.content, newline=""))]
        columns = {name: [r[name] for r in rows] for name in layout.fields}
        if layout.sequenced:
            columns = {"seq": list(range(len(rows))), "exported_at": pa.nulls(len(rows), pa.timestamp("us", "UTC")), **columns}
        pq.write_table(pa.table(columns), f"{folder}/{layout.table}.parquet")
    assert bag(runs.ledger_import_csv(spark, source)) == bag(runs.history_report(spark, folder))
