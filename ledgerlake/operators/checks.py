"""Integrity checks that return every offending row instead of stopping at the first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.enrich import spread_join


def duplicate_keys(masters: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Ids occurring in two or more rows of a master extract.

    ``masters`` maps a table name to (raw extract, id column). Ids compare as
    exact text; a NULL id is reported with key_value NULL whenever it occurs.
    """
    parts = []
    for table, (raw, key) in masters.items():
        counted = raw.groupBy(F.col(key).alias("key_value")).agg(
            F.count(F.lit(1)).cast("bigint").alias("occurrences")
        )
        parts.append(
            counted.filter((F.col("occurrences") > 1) | F.col("key_value").isNull()).select(
                F.lit(table).alias("table_name"), "key_value", "occurrences"
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def orphan_references(history: DataFrame, account_table: DataFrame, party_table: DataFrame) -> DataFrame:
    """Lines whose non-NULL account or party id is missing from its master table.

    '' is a value like any other, so an empty account id is an orphan.
    """
    acc_ids = account_table.select(F.col("id").alias("account_id"))
    party_ids = party_table.select(F.col("id").alias("party_id"))
    accounts = (
        history.filter(F.col("account_id").isNotNull())
        .join(acc_ids, "account_id", "left_anti")
        .select(F.col("id").alias("line_id"), "document_id", F.lit("account").alias("kind"), F.col("account_id").alias("value"))
    )
    parties = (
        spread_join(history.filter(F.col("party_id").isNotNull()), party_ids, "party_id", F.col("id"), "left_anti")
        .select(F.col("id").alias("line_id"), "document_id", F.lit("party").alias("kind"), F.col("party_id").alias("value"))
    )
    return accounts.unionByName(parties)
