"""Audit of supplier invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.ledger import MONEY


def double_booked_invoices(supplier_rows: DataFrame, within_days: int = 30) -> DataFrame:
    """Pairs of documents that book the same amount of the same supplier within some days.

    Invoices are credits in purchase journals. Dates are cut into stretches one day
    longer than ``within_days``; an invoice can only pair with one of its own stretch
    or the next, so invoices of a regular amount meet their neighbours in time, not all
    others.

    ``supplier_rows`` is the supplier report with ``document_id``. Columns:
    ``first_document_id`` (the earlier one, or the smaller id), ``second_document_id``,
    ``party_id``, ``amount``, ``first_number``, ``second_number`` and ``days``.
    """
    invoices = (
        supplier_rows.where((F.col("credit") > 0) & (F.col("journal_category") == "PUR"))
        .select("party_id", F.col("credit").alias("amount"), "document_id", "number", "dt")
        .distinct()
    )
    stretch = F.floor(F.datediff("dt", F.lit("1970-01-01").cast("date")) / (within_days + 1))
    key = ["party_id", "amount", "stretch"]
    own = F.struct("document_id", "number", "dt")
    first = invoices.select("party_id", "amount", own.alias("a"), F.explode(F.array(stretch, stretch + 1)).alias("stretch"))
    second = invoices.select("party_id", "amount", own.alias("b"), stretch.alias("stretch"))
    days = F.datediff("b.dt", "a.dt")
    later = (F.col("b.dt") > F.col("a.dt")) | ((F.col("b.dt") == F.col("a.dt")) & (F.col("b.document_id") > F.col("a.document_id")))
    return first.join(second, key).where(later & (days <= within_days)).select(
        F.col("a.document_id").alias("first_document_id"),
        F.col("b.document_id").alias("second_document_id"),
        "party_id",
        F.col("amount").cast(MONEY).alias("amount"),
        F.col("a.number").alias("first_number"),
        F.col("b.number").alias("second_number"),
        days.alias("days"),
    )
