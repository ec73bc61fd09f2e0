"""Validation and parsing of the text fields of the bookkeeping extracts.

Every extract field arrives as text. A field is only converted after it has
been validated, so that ANSI mode never raises on dirty input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN = -2147483648
INT32_MAX = 2147483647
MAX_YEAR = 21474835

# A number: optional minus and ASCII digits.
_NUMBER_PATTERN = r"^-?[0-9]+\z"
# An amount: optional minus, digits, optional '.' and fraction digits.
_AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
# Amounts must stay below 10^13, i.e. at most 13 significant integer digits.
_AMOUNT_INT_DIGITS = 13
# A date: four-digit year, month and day of one or two digits.
_DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def as_text(name: str) -> Column:
    """The field as text, with a missing value read as ''."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def is_int32(c: Column) -> Column:
    """True when the text is an optionally signed decimal integer that fits 32 bits.

    The pattern rules out blanks and '+', which a cast would accept; the cast
    then rejects values outside the 32-bit range, leading zeros included.
    """
    return F.coalesce(c.rlike(_NUMBER_PATTERN) & c.try_cast("int").isNotNull(), F.lit(False))


def is_year(c: Column) -> Column:
    """True when the text is an integer that can form a period ``year * 100 + month`` of 32 bits."""
    return F.coalesce(is_int32(c) & c.try_cast("int").between(-MAX_YEAR, MAX_YEAR), F.lit(False))


def parse_int(c: Column) -> Column:
    """The integer value of text accepted by :func:`is_int32`, else NULL."""
    return F.when(c.rlike(_NUMBER_PATTERN), c.try_cast("int"))


def is_amount(c: Column) -> Column:
    """True when the text is a plain signed decimal amount below 10^13 in magnitude."""
    integer_part = F.substring_index(F.ltrim(c, F.lit("-")), ".", 1)
    significant = F.ltrim(integer_part, F.lit("0"))
    return F.coalesce(
        c.rlike(_AMOUNT_PATTERN)
        & (F.length(significant) <= _AMOUNT_INT_DIGITS)
        & c.try_cast("decimal(15,2)").isNotNull(),
        F.lit(False),
    )


def parse_amount(c: Column) -> Column:
    """Amount rounded half away from zero to two decimals, NULL when invalid."""
    return F.when(c.rlike(_AMOUNT_PATTERN), c.try_cast("decimal(15,2)"))


def is_date(c: Column) -> Column:
    """True when the text is a real calendar date written year-month-day."""
    return F.coalesce(
        c.rlike(_DATE_PATTERN) & c.try_cast("date").isNotNull(),
        F.lit(False),
    )


def parse_date(c: Column) -> Column:
    """The date of text accepted by :func:`is_date`, else NULL."""
    return F.when(c.rlike(_DATE_PATTERN), c.try_cast("date"))
