"""Chunked running totals against a plain Python running sum."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.operators.analytics import CHUNK_BITS, running_total


def test_running_total_across_chunks(spark):
    rng = random.Random(11)
    rows = []
    line_ids = rng.sample(range(0, 5 << CHUNK_BITS), 900)
    for i, line_id in enumerate(line_ids):
        # One hot party holds most rows; dates repeat so ties are broken by line id.
        party = "HOT" if i % 5 else f"P{i % 7}"
        day = dt.date(2023, 1, 1) + dt.timedelta(days=rng.randrange(6))
        rows.append((party, day, line_id, Decimal(rng.randrange(-5000, 5000)) / 100))
    df = spark.createDataFrame(rows, "party string, dt date, line_id bigint, amount decimal(15,2)").repartition(7)
    got = {
        r.line_id: r.running
        for r in running_total(df, ["party"], "dt", "line_id", F.col("amount"), "running").collect()
    }
    expected = {}
    for party in {r[0] for r in rows}:
        total = Decimal("0")
        for _, _, line_id, amount in sorted((r for r in rows if r[0] == party), key=lambda r: (r[1], r[2])):
            total += amount
            expected[line_id] = total
    assert got == expected
