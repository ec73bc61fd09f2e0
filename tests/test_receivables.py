"""Settlement against a plain loop over each customer's items, and how a busy party's lines are dealt."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import receivables
from ledgerlake.operators.enrich import history_report
from ledgerlake.operators.receivables import payment_allocation

ROWS = "id long, party_id string, dt date, debit decimal(15,2), credit decimal(15,2), tallied boolean"


def plain(rows):
    """Payments in turn settle the first invoice that still owes something."""
    out = []
    for party in {r[1] for r in rows}:
        own = sorted((r[2], r[0], r[3], r[4]) for r in rows if r[1] == party and not r[5])
        invoices = [[i, day, debit] for day, i, debit, _ in own if debit > 0]
        for day, i, _, credit in own:
            while credit > 0 and invoices:
                paid = min(credit, invoices[0][2])
                credit -= paid
                invoices[0][2] -= paid
                out.append((invoices[0][0], i, party, paid, invoices[0][2], (day - invoices[0][1]).days))
                if not invoices[0][2]:
                    invoices.pop(0)
    return sorted(out)


@pytest.mark.parametrize("per_task", [1 << 16, 7])
def test_settlement(spark, monkeypatch, per_task):
    monkeypatch.setattr(receivables, "ITEMS_PER_TASK", per_task)
    rng = random.Random(per_task)
    rows = []
    for i in range(600):
        party = rng.choice(["A", "A", "A", "B", "C", "D"])
        amount = Decimal(rng.choice([1, 5, 5, 10, rng.randint(1, 90_000)])) / 100
        invoice = rng.random() < {"A": 0.5, "B": 0.9, "C": 0.1, "D": 1}[party]
        day = dt.date(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 20))
        rows.append((i * 70_000, party, day, amount if invoice else Decimal(0), Decimal(0) if invoice else amount, rng.random() < 0.1))
    rows.append((1, "A", dt.date(2024, 1, 3), Decimal(0), Decimal(0), False))
    got = payment_allocation(spark.createDataFrame(rows, ROWS))
    assert sorted(tuple(r) for r in got.collect()) == plain(rows)


def test_lines_of_one_party_meet_in_several_tasks(spark):
    """With broadcasts off, the join with the party list leaves a busy party's lines in many partitions."""
    lines = spark.range(4000).select(
        F.lit(202301).alias("period_id"), F.lit("VEN").alias("journal_id"), F.col("id").cast("int").alias("number"), F.lit(dt.date(2023, 1, 2)).alias("dt"),
        F.lit("").alias("description"), F.lit(None).cast("string").alias("account_id"), F.lit("BUSY").alias("party_id"),
        F.lit(1).cast("decimal(15,2)").alias("debit"), F.lit(0).cast("decimal(15,2)").alias("credit"), F.lit(False).alias("tallied"), F.lit(None).cast("int").alias("tally_number"),
    )
    journals = spark.createDataFrame([("VEN", "Sales", "SAL")], "id string, name string, category string")
    accounts = spark.createDataFrame([("7", True, 1, "Income", "")], "id string, header boolean, level short, name string, category string")
    parties = spark.createDataFrame([("BUSY", "Busy Ltd", True, False, "B2B"), ("X", "", False, True, "")], "id string, name string, customer boolean, supplier boolean, category string")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        report = history_report(lines, journals, accounts, parties)
        counts = [r["count"] for r in report.where("party_name = 'Busy Ltd'").groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value) if value is not None else spark.conf.unset(name)
    assert sum(counts) == 4000 and len(counts) >= 3 and max(counts) < 3000
