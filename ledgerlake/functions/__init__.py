"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark built-ins,
so the expressions stay inside whole-stage code generation.
"""

from ledgerlake.functions.text import (
    as_text,
    is_amount,
    is_date,
    is_int32,
    parse_amount,
    parse_date,
    parse_int,
)
from ledgerlake.functions.ledger import (
    account_filter,
    fiscal_period,
    label,
    match_status,
    month_end,
    period_columns,
    period_quarter,
    round_half_up_4,
    safe_ratio,
    signed_measures,
    split_amount,
)

__all__ = [
    "as_text",
    "is_amount",
    "is_date",
    "is_int32",
    "parse_amount",
    "parse_date",
    "parse_int",
    "account_filter",
    "fiscal_period",
    "label",
    "match_status",
    "month_end",
    "period_columns",
    "period_quarter",
    "round_half_up_4",
    "safe_ratio",
    "signed_measures",
    "split_amount",
]
