"""What customers owe: payments settled with invoices, and the dunning list.

The input is the customer report with each line's ``id`` (see
:func:`customer_lines`). One customer may have a large share of all lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.ledger import MONEY, TOTAL
from ledgerlake.operators.analytics import running_total
from ledgerlake.operators.enrich import history_report, spread_join
from ledgerlake.operators.reports import customer_report

# Open items of one customer that are settled in one task, about.
ITEMS_PER_TASK = 1 << 16


def customer_lines(numbered: DataFrame, journals: DataFrame, accounts: DataFrame, parties: DataFrame) -> DataFrame:
    """The customer report with the ``id`` of each line."""
    return customer_report(history_report(numbered, journals, accounts, parties, carry=("id",)))


def payment_allocation(customer_rows: DataFrame) -> DataFrame:
    """Settle each customer's open invoices with their open payments, both oldest first.

    Open debits are invoices, open credits are payments. Laid end to end by date and
    line id, the invoices of a customer cover the amounts from 0 to their sum, and so do
    the payments. Where an invoice and a payment cover the same stretch, the one pays
    the other. Every stretch ends with an invoice or a payment, so each line looks for
    the line of either kind that ends next, itself included. That is one pass in order
    of these ends, without pairing lines. The lines of a large customer are cut into
    ranges of amounts, which several tasks go through; only the first invoice and the
    first payment of each range are passed on.

    Columns: ``invoice_line_id``, ``payment_line_id``, ``party_id``, ``allocated``,
    ``invoice_left`` (what is still owed after this payment) and ``days`` from invoice
    to payment. ``customer_rows`` is read several times, so it should be a written table.
    """
    is_invoice = F.col("debit") > 0
    open_rows = customer_rows.where("not tallied and (debit > 0 or credit > 0)").select(
        "id", "party_id", "dt", is_invoice.alias("is_invoice"), (F.col("debit") + F.col("credit")).cast(TOTAL).alias("amount")
    )
    ends = running_total(open_rows, ["party_id", "is_invoice"], "dt", "id", F.col("amount"), "upto")

    sizes = open_rows.groupBy("party_id").agg(F.sum("amount").alias("total"), F.ceil(F.count("*") / ITEMS_PER_TASK).alias("ranges"))
    placed = spread_join(ends, sizes, "party_id", F.col("id"), "inner")
    share = F.floor(F.col("upto").cast("double") / F.col("total").cast("double") * F.col("ranges"))
    line = F.struct("id", "dt", (F.col("upto") - F.col("amount")).alias("start"), "upto")
    kinds = {"invoice": F.when(F.col("is_invoice"), line), "payment": F.when(~F.col("is_invoice"), line)}
    placed = placed.select("party_id", "upto", share.alias("range"), *[c.alias(k) for k, c in kinds.items()])

    backwards = Window.partitionBy("party_id", "range").orderBy(F.desc("upto")).rowsBetween(Window.unboundedPreceding, 0)
    later = Window.partitionBy("party_id").orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    firsts = placed.groupBy("party_id", "range").agg(*[F.min_by(k, F.when(F.col(k).isNotNull(), F.col("upto"))).alias(k) for k in kinds])
    following = firsts.select("party_id", "range", *[F.last(k, ignorenulls=True).over(later).alias(f"later_{k}") for k in kinds])
    nearest = placed.select("party_id", "range", "upto", *[F.last(k, ignorenulls=True).over(backwards).alias(k) for k in kinds])
    met = nearest.join(following, ["party_id", "range"]).select(
        "party_id", "upto", *[F.coalesce(k, f"later_{k}").alias(k) for k in kinds]
    )
    return (
        met.where("invoice is not null and payment is not null")
        .withColumn("allocated", F.col("upto") - F.greatest("invoice.start", "payment.start"))
        .where("allocated > 0")
        .select(
            F.col("invoice.id").alias("invoice_line_id"),
            F.col("payment.id").alias("payment_line_id"),
            "party_id",
            F.col("allocated").cast(MONEY).alias("allocated"),
            (F.col("invoice.upto") - F.col("upto")).cast(MONEY).alias("invoice_left"),
            F.datediff("payment.dt", "invoice.dt").alias("days"),
        )
    )


def party_dunning(customer_rows: DataFrame, as_of: str) -> DataFrame:
    """Open customer invoices dated before ``as_of``, with the customer's last payment.

    There are no due dates, so an invoice is overdue from the day after its date. The
    last payment is the sum of all credits in financial journals on the latest such
    day, not after ``as_of``; credit notes don't count.
    """
    day = F.to_date(F.lit(as_of))
    paid = customer_rows.where((F.col("credit") > 0) & (F.col("journal_category") == "FIN") & (F.col("dt") <= day))
    by_day = paid.groupBy("party_id", "dt").agg(F.sum("credit").alias("credit"))
    last = by_day.groupBy("party_id").agg(
        F.max("dt").alias("last_payment_dt"), F.max_by("credit", "dt").cast(TOTAL).alias("last_payment")
    )
    overdue = customer_rows.where(~F.col("tallied") & (F.col("debit") > 0) & (F.col("dt") < day)).select(
        F.col("id").alias("line_id"), "party_id", "party_name", "number", "dt",
        F.col("debit").cast(MONEY).alias("amount"), F.datediff(day, "dt").alias("days_past"),
    )
    return spread_join(overdue, last, "party_id", F.col("line_id")).select(*overdue.columns, "last_payment_dt", "last_payment")
