"""Validation functions against plain-Python statements of the same rules."""

import datetime as dt
import math
import random
import re
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlake.functions.ledger import safe_ratio
from ledgerlake.functions.text import is_amount, is_date, is_int32, parse_amount, parse_int


def py_int32(s: str) -> bool:
    return re.fullmatch(r"-?[0-9]+", s) is not None and -(2**31) <= int(s) < 2**31


def py_amount(s: str) -> bool:
    if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", s) is None:
        return False
    return abs(Decimal(s)) < Decimal(10) ** 13 and abs(Decimal(s).quantize(Decimal("0.01"), ROUND_HALF_UP)) < Decimal(10) ** 13


def py_date(s: str) -> bool:
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", s)
    if not m:
        return False
    try:
        dt.date(int(m[1]), int(m[2]), int(m[3]))
        return True
    except ValueError:
        return False


# Odd texts seen in exports: padding, signs, separators, huge numbers, blanks.
ODD = [
    "", " ", "0", "-0", "007", "+5", " 5", "5 ", "2147483647", "2147483648", "-2147483648", "-2147483649",
    "0000000000000000000012", "99999999999999999999", "1.234,56", "n/a", "12.", ".5", "-", "1e5",
    "9999999999999.99", "9999999999999.995", "10000000000000", "0.004", "-0.005", "200.005", "١٢",
    "2023-7-5", "2023-02-30", "2024-02-29", "2023-13-01", "23-1-1", "2023-01-001", "2023/01/01",
]

texts = st.one_of(
    st.sampled_from(ODD),
    st.from_regex(r"-?[0-9]{1,16}(\.[0-9]{1,4})?", fullmatch=True),
    st.from_regex(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", fullmatch=True),
    st.text(alphabet="0123456789-. ,+", max_size=14),
)


def _evaluate(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    c = F.col("s")
    return df.select(
        "s", is_int32(c).alias("i"), is_amount(c).alias("a"), is_date(c).alias("d"),
        parse_int(c).alias("pi"), parse_amount(c).alias("pa"),
    ).collect()


def test_odd_values(spark):
    for row in _evaluate(spark, ODD):
        assert row.i == py_int32(row.s), row.s
        assert row.a == py_amount(row.s), row.s
        assert row.d == py_date(row.s), row.s
        if row.i:
            assert row.pi == int(row.s)
        if row.a:
            assert row.pa == Decimal(row.s).quantize(Decimal("0.01"), ROUND_HALF_UP)


@settings(max_examples=5, deadline=None)
@given(st.lists(texts, min_size=1, max_size=60))
def test_random_texts(spark, values):
    for row in _evaluate(spark, values):
        assert (row.i, row.a, row.d) == (py_int32(row.s), py_amount(row.s), py_date(row.s)), row.s


def test_ratios_round_once(spark):
    """Quotients next to a half, against fractions of whole numbers."""
    rng = random.Random(3)
    amount = lambda: Decimal(rng.choice([rng.randint(-500, 500), rng.randint(-10**12, 10**12)])) / 100
    rows = [(Decimal("3857143500.03"), Decimal("9000000000.07")), (Decimal(0), Decimal(3)), (Decimal(3), Decimal(0)), (None, Decimal(1)), (Decimal(1), None)]
    rows += [(amount(), amount()) for _ in range(300)] + [(Decimal(n) / 100, Decimal(d)) for n in range(-60, 60, 7) for d in (-8, 8, 16, 160)]
    df = spark.createDataFrame(rows, "n decimal(22,4), d decimal(22,4)")
    for factor in (1, 100):
        for row in df.select("n", "d", safe_ratio(F.col("n"), F.col("d"), factor).alias("q")).collect():
            if row.n is None or not row.d:
                assert row.q is None
                continue
            exact = Fraction(row.n) * factor * 10_000 / Fraction(row.d)
            half_up = math.floor(abs(exact) + Fraction(1, 2)) * (1 if exact >= 0 else -1)
            assert row.q == Decimal(half_up) / 10_000, row
