"""Bookkeeping expressions: periods, amounts, labels, measures and ratios."""

from __future__ import annotations

from decimal import Decimal
from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.text import parse_int

Predicate = Union[Column, str]

MONEY = "decimal(15,2)"
MEASURE = "decimal(16,2)"
TOTAL = "decimal(26,2)"
KPI_VALUE = "decimal(22,4)"


def fiscal_period(year: Column, month: Column) -> Column:
    """``year * 100 + month`` with the month clamped to 1..12.

    Month 0 (opening entries) folds into January and month 13 (closing
    entries) into December, whatever the document date says.
    """
    return (year * 100 + F.least(F.greatest(month, F.lit(1)), F.lit(12))).cast("int")


def split_amount(amount: Column) -> tuple[Column, Column]:
    """Signed amount to (debit, credit): positive is a debit, negative a credit."""
    zero = F.lit(0).cast(MONEY)
    debit = F.when(amount > 0, amount).otherwise(zero).cast(MONEY)
    credit = F.when(amount < 0, -amount).otherwise(zero).cast(MONEY)
    return debit, credit


def match_status(status: Column, match_no: Column) -> tuple[Column, Column]:
    """(tallied, tally_number): 'T' marks a matched line; the match number as an integer.

    The two are independent: a line may carry a number without being matched.
    ``match_no`` must already be validated ('' or a 32-bit number).
    """
    return (status == "T"), parse_int(match_no)


def period_quarter(period_id: Column) -> Column:
    """Quarter number ``year * 10 + month div 4 + 1``.

    This groups months 1-3, 4-7, 8-11 and 12, which is the ledger's own
    numbering and deliberately not the calendar quarter.
    """
    year = F.floor(period_id / 100)
    month = period_id % 100
    return (year * 10 + F.floor(month / 4) + 1).cast("int")


def period_columns(period_id: str = "period_id") -> list[Column]:
    """period_year, period_month, period_quarter and period_id, in report order."""
    p = F.col(period_id)
    return [
        F.floor(p / 100).cast("int").alias("period_year"),
        (p % 100).cast("int").alias("period_month"),
        period_quarter(p).alias("period_quarter"),
        p.cast("int").alias("period_id"),
    ]


def label(code: Column, name: Column) -> Column:
    """``code - name``; NULL when either part is NULL."""
    return F.concat(code, F.lit(" - "), name)


def signed_measures(debit: Column, credit: Column, *, cast: str = MEASURE) -> list[Column]:
    """credit_debit, debit_credit and balance (gross turnover, debit plus credit)."""
    return [
        (credit - debit).cast(cast).alias("credit_debit"),
        (debit - credit).cast(cast).alias("debit_credit"),
        (debit + credit).cast(cast).alias("balance"),
    ]


def account_filter(pred: Predicate) -> Column:
    """A configured line predicate as a Column; NULL results never match."""
    column = F.expr(pred) if isinstance(pred, str) else pred
    return F.coalesce(column, F.lit(False))


def prefix_predicate(*prefixes: str, column: str = "account_id") -> str:
    """Spark SQL predicate matching ids that start with any of the prefixes."""
    return " or ".join(f"{column} like '{p}%'" for p in prefixes)


def round_half_up_4(value: Column) -> Column:
    """Round half away from zero to four decimals, typed as a KPI value."""
    return F.round(value, 4).cast(KPI_VALUE)


def safe_ratio(numerator: Column, denominator: Column, factor: int = 1) -> Column:
    """``factor * numerator / denominator`` rounded half away from zero to four decimals.

    NULL when either side is NULL or the denominator is zero. The quotient is taken in
    whole numbers and rounded once, by its remainder, so values next to a half are
    right. Operands have the KPI type; ``factor`` has at most three digits.
    """
    whole = lambda c: F.abs(c.cast(KPI_VALUE) * F.lit(10_000)).cast("decimal(22,0)")
    scaled = whole(numerator) * F.lit(factor * 10_000).cast("decimal(7,0)")
    divisor = F.nullif(whole(denominator), F.lit(0).cast("decimal(22,0)"))
    rest = scaled % divisor
    quotient = ((scaled - rest) / divisor).cast("decimal(26,0)") + F.when(2 * rest >= divisor, 1).otherwise(0)
    value = (quotient.cast("decimal(26,0)") * F.lit(Decimal("0.0001"))).cast(KPI_VALUE)
    return F.when((numerator < 0) != (denominator < 0), -value).otherwise(value).cast(KPI_VALUE)


def month_end(period_id: Column) -> Column:
    """Last day of the month of a YYYYMM period."""
    return F.last_day(
        F.make_date(F.floor(period_id / 100).cast("int"), (period_id % 100).cast("int"), F.lit(1))
    )
