"""Report views over the enriched history: cost, revenue, P&L, sub-ledgers, balances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.config import Predicate
from ledgerlake.functions.ledger import MEASURE, TOTAL, account_filter, period_columns
from ledgerlake.operators.enrich import ACCOUNT_COLUMNS, CLASS_COLUMNS, with_account, with_account_classes

BALANCE_MEASURES = ["debit", "credit", "debit_credit", "credit_debit", "balance"]


def cost_report(history: DataFrame, pred: Predicate) -> DataFrame:
    """Lines matching the cost filter; amount_cost = debit - credit."""
    return history.filter(account_filter(pred)).withColumns(
        {
            "amount_cost": F.col("debit_credit").cast(MEASURE),
            "amount_revenue": F.lit(0).cast(MEASURE),
        }
    )


def revenue_report(history: DataFrame, pred: Predicate) -> DataFrame:
    """Lines matching the revenue filter; amount_revenue = credit - debit."""
    return history.filter(account_filter(pred)).withColumns(
        {
            "amount_cost": F.lit(0).cast(MEASURE),
            "amount_revenue": F.col("credit_debit").cast(MEASURE),
        }
    )


def profit_loss_report(cost: DataFrame, revenue: DataFrame) -> DataFrame:
    """Cost and revenue views stacked as a bag; a line in both appears twice."""
    return cost.unionByName(revenue)


def party_report(history: DataFrame) -> DataFrame:
    """Sub-ledger lines: a party and no account."""
    return history.filter(F.col("account_id").isNull() & F.col("party_id").isNotNull())


def customer_report(history: DataFrame) -> DataFrame:
    """Sub-ledger lines of parties flagged as customers."""
    return party_report(history).filter(F.coalesce(F.col("party_customer"), F.lit(False)))


def supplier_report(history: DataFrame) -> DataFrame:
    """Sub-ledger lines of parties flagged as suppliers."""
    return party_report(history).filter(F.coalesce(F.col("party_supplier"), F.lit(False)))


def _sum(c: str) -> Column:
    return F.sum(c).cast(TOTAL)


def account_totals(lines: DataFrame) -> DataFrame:
    """Monthly sums per account over ledger lines ('' is an account; party lines never count).

    A grouped sum with map-side partial aggregation: a hot bank account adds
    work to its partial sums, not to one reducer.
    """
    sums = (
        lines.filter(F.col("account_id").isNotNull())
        .groupBy("period_id", "account_id")
        .agg(F.sum("debit").alias("d"), F.sum("credit").alias("c"))
    )
    return sums.select(
        F.col("period_id").cast("int").alias("period_id"),
        "account_id",
        F.col("d").cast(TOTAL).alias("debit"),
        F.col("c").cast(TOTAL).alias("credit"),
        (F.col("c") - F.col("d")).cast(TOTAL).alias("credit_debit"),
        (F.col("d") - F.col("c")).cast(TOTAL).alias("debit_credit"),
        (F.col("d") + F.col("c")).cast(TOTAL).alias("balance"),
    )


def prior_year(df: DataFrame, keys: list[str], measures: list[str], suffix: str = "1") -> DataFrame:
    """Add each measure of the same key exactly one year earlier (period_id - 100), 0 when absent.

    A range frame on the period number, not a row offset, so gaps in the
    months never shift the comparison.
    """
    w = Window.partitionBy(*keys).orderBy("period_id").rangeBetween(-100, -100)
    return df.withColumns(
        {
            f"{m}{suffix}": F.coalesce(F.sum(m).over(w), F.lit(0)).cast(df.schema[m].dataType)
            for m in measures
        }
    )


def balance_report(totals: DataFrame, account_table: DataFrame) -> DataFrame:
    """Monthly account movements with classes and the same month of the prior year."""
    compared = prior_year(totals, ["account_id"], BALANCE_MEASURES)
    enriched = with_account_classes(with_account(compared, account_table), account_table)
    return enriched.select(
        *period_columns("period_id"),
        *ACCOUNT_COLUMNS,
        *CLASS_COLUMNS,
        *BALANCE_MEASURES,
        *[f"{m}1" for m in BALANCE_MEASURES],
    )
