"""Enrichment of posting lines with journal, account, class and party attributes.

The journal and account lists have a fixed size and are joined by Spark's
size-checked broadcast (``spark.sql.autoBroadcastJoinThreshold``); the party
list grows with the data, so its join strategy is left to adaptive
execution. Where it is shuffled, :func:`spread_join` deals the lines of one
party to several tasks. Dimensions are unique by id, so the left joins never multiply
lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.ledger import MEASURE, label, period_columns, signed_measures

CLASS_LEVELS = (1, 2, 3)

# Tasks over which the lines of one party are dealt when they are joined with the party list.
SPREAD = 8

ACCOUNT_COLUMNS = ["account_id", "account_name", "account_label", "account_category"]
CLASS_COLUMNS = [
    c
    for n in CLASS_LEVELS
    for c in (f"account_class{n}", f"account_class{n}_name", f"account_class{n}_label")
]
PERIOD_COLUMNS = ["period_year", "period_month", "period_quarter", "period_id"]

HISTORY_COLUMNS = (
    PERIOD_COLUMNS
    + ["journal_id", "number", "journal_category", "journal_name", "dt", "description"]
    + ACCOUNT_COLUMNS
    + CLASS_COLUMNS
    + ["party_id", "party_name", "party_label", "party_category", "party_customer", "party_supplier"]
    + ["debit", "credit", "credit_debit", "debit_credit", "balance", "tallied", "tally_number"]
)


def spread_join(df: DataFrame, lookup: DataFrame, key: str, place: Column, how: str = "left", copies: int = SPREAD) -> DataFrame:
    """Join ``lookup`` by ``key`` in such a way that rows with the same key don't all meet in one task.

    Every row of ``lookup`` stands ``copies`` times, and ``place``, a whole number that
    differs between rows with the same key, says which copy a row meets. This suits a
    lookup that is much smaller than ``df`` but may be too large to broadcast.
    """
    copied = lookup.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    return df.withColumn("_copy", F.pmod(place, F.lit(copies)).cast("int")).join(copied, [key, "_copy"], how).drop("_copy")


def _account_lookup(account_table: DataFrame, n: int) -> DataFrame:
    """The account list as (id, name, category), aliased per use.

    Every lookup has the same shape, so Spark builds one broadcast of the
    account list and reuses it for the account and its three classes.
    """
    return account_table.select("id", "name", "category").alias(f"acc{n}")


def with_account(df: DataFrame, account_table: DataFrame) -> DataFrame:
    """Add account name, label and category by exact id; NULL for unknown ids."""
    acc = _account_lookup(account_table, 0)
    joined = df.join(acc, df["account_id"] == F.col("acc0.id"), "left")
    return joined.select(
        df["*"],
        F.col("acc0.name").alias("account_name"),
        F.col("acc0.category").alias("account_category"),
    ).withColumn("account_label", label(F.col("account_id"), F.col("account_name")))


def with_account_classes(df: DataFrame, account_table: DataFrame) -> DataFrame:
    """Add the three account classes: the id's first 1, 2 and 3 characters.

    A class's name and label come from the account with exactly that id; when
    there is none (or the line has no account) both are ''.
    """
    out = df
    for n in CLASS_LEVELS:
        code = f"account_class{n}"
        out = out.withColumn(code, F.substring(F.col("account_id"), 1, n))
        cls = _account_lookup(account_table, n)
        joined = out.join(cls, out[code] == F.col(f"acc{n}.id"), "left")
        hit = F.col(f"acc{n}.id").isNotNull()
        name = F.col(f"acc{n}.name")
        out = joined.select(
            out["*"],
            F.when(hit, F.coalesce(name, F.lit(""))).otherwise("").alias(f"{code}_name"),
            F.when(hit, F.coalesce(label(out[code], name), F.lit(""))).otherwise("").alias(f"{code}_label"),
        )
    return out


def with_accounts(lines: DataFrame, journal_table: DataFrame, account_table: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The columns of the history report that need no party list: document, journal, account, classes and amounts."""
    jrn = journal_table.select(
        F.col("id").alias("journal_id"),
        F.col("name").alias("journal_name"),
        F.col("category").alias("journal_category"),
    )
    base = lines.select(
        "period_id", "journal_id", "number", "dt", "description",
        "account_id", "party_id", "debit", "credit", "tallied", "tally_number", *carry,
    )
    enriched = with_account_classes(with_account(base.join(jrn, "journal_id", "left"), account_table), account_table)
    return enriched.select(
        *period_columns("period_id"),
        *[c for c in enriched.columns if c not in PERIOD_COLUMNS],
        *signed_measures(F.col("debit"), F.col("credit"), cast=MEASURE),
    )


def history_report(
    lines: DataFrame,
    journal_table: DataFrame,
    account_table: DataFrame,
    party_table: DataFrame,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Every ledger and party line with document, journal, account, classes and party.

    ``carry`` names extra line columns to keep at the end of each row.
    """
    prt = party_table.select(
        F.col("id").alias("party_id"),
        F.col("name").alias("party_name"),
        F.col("category").alias("party_category"),
        F.col("customer").alias("party_customer"),
        F.col("supplier").alias("party_supplier"),
    )
    enriched = with_accounts(lines, journal_table, account_table, carry)
    # Most lines have no party; a key of their own keeps them from meeting in a few tasks.
    place = F.pmod(F.xxhash64("period_id", "journal_id", "number", "account_id", "debit", "credit"), F.lit(4096))
    party_key = F.coalesce(F.col("party_id"), F.concat(F.lit("\0"), place.cast("string")))
    prt = prt.withColumnRenamed("party_id", "party_key")
    enriched = spread_join(enriched.withColumn("party_key", party_key), prt, "party_key", place)
    return enriched.select(
        *PERIOD_COLUMNS,
        "journal_id",
        "number",
        "journal_category",
        "journal_name",
        "dt",
        "description",
        *ACCOUNT_COLUMNS,
        *CLASS_COLUMNS,
        "party_id",
        "party_name",
        label(F.col("party_id"), F.col("party_name")).alias("party_label"),
        "party_category",
        "party_customer",
        "party_supplier",
        "debit",
        "credit",
        "credit_debit",
        "debit_credit",
        "balance",
        "tallied",
        "tally_number",
        *carry,
    )
