"""Monthly financial KPIs.

All enabled KPIs come from one shared scan: a single ``groupBy(period_id)``
with one conditional sum per KPI, combined map-side, so the output has one
row per month whatever the number of lines. Ratios and margins are then a
projection of that one row, and the wide row is unpivoted to
``(kpi_id, period_id, value)``.

Row rules: an amount KPI has a row only for months with a matching line;
solvency and liquidity have a row for every month that has a document;
margins have a row for every month in which some earlier KPI has one. A row
may hold a NULL value (missing side or zero divisor).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.config import (
    KPI_BY_NAME,
    KPI_CATALOGUE,
    MARGIN_DENOMINATOR,
    LedgerConfig,
)
from ledgerlake.functions.ledger import (
    KPI_VALUE,
    account_filter,
    month_end,
    period_columns,
    round_half_up_4,
    safe_ratio,
)

KPI_COLUMNS = ["kpi_id", "period_id", "value"]


def _col_name(name: str) -> str:
    return name.replace(".", "_")


def kpi_aggregates(config: LedgerConfig) -> list[Column]:
    is_cost = account_filter(config.cost_filter)
    is_revenue = account_filter(config.revenue_filter)
    views = {"history": F.lit(True), "cost": is_cost, "revenue": is_revenue}
    aggs: list[Column] = [F.count(F.lit(1)).alias("_lines")]
    for k in KPI_CATALOGUE:
        if not config.enabled(k.name):
            continue
        setting = config.kpis[k.name]
        col = _col_name(k.name)
        if k.kind == "amount":
            pred = account_filter(setting.filter) if setting.filter is not None else F.lit(True)
            if k.source == "profit_loss":
                # Stacked views: a line in both the cost and the revenue view counts twice.
                aggs.append(F.sum(F.when(is_cost & pred, F.col(k.measure))).alias(f"{col}__a"))
                aggs.append(F.sum(F.when(is_revenue & pred, F.col(k.measure))).alias(f"{col}__b"))
            else:
                aggs.append(F.sum(F.when(views[k.source] & pred, F.col(k.measure))).alias(col))
        elif k.kind == "solvency":
            aggs.append(F.sum(F.when(account_filter(setting.assets), F.col("credit_debit"))).alias(f"{col}__assets"))
            aggs.append(
                F.sum(F.when(account_filter(setting.liabilities), F.col("debit_credit"))).alias(f"{col}__liabilities")
            )
    return aggs


def kpi_partial_sums(history: DataFrame, config: LedgerConfig, *by: str) -> DataFrame:
    """Additive per-month sums behind the KPIs, also per column in ``by``; sums of disjoint line sets add up."""
    return history.groupBy(*by, "period_id").agg(*kpi_aggregates(config))


def combine_kpi_sums(partials: DataFrame) -> DataFrame:
    """Add partial KPI sums of several line sets (NULL stays NULL only when all parts are)."""
    value_cols = [c for c in partials.columns if c != "period_id"]
    return partials.groupBy("period_id").agg(*[F.sum(c).alias(c) for c in value_cols])


def kpi_wide(history: DataFrame, config: LedgerConfig) -> DataFrame:
    """One row per month with one rounded value column and one ``has_`` flag per enabled KPI."""
    return kpi_wide_from_sums(kpi_partial_sums(history, config), config)


def kpi_wide_from_sums(sums: DataFrame, config: LedgerConfig) -> DataFrame:
    """Rounded KPI values and row flags from the per-month sums."""
    values: dict[str, Column] = {}
    present: dict[str, Column] = {}
    any_before: Column = F.lit(False)
    for k in KPI_CATALOGUE:
        if not config.enabled(k.name):
            continue
        col = _col_name(k.name)
        if k.kind == "amount":
            if k.source == "profit_loss":
                a, b = F.col(f"{col}__a"), F.col(f"{col}__b")
                raw = F.when(a.isNotNull() | b.isNotNull(), F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))
            else:
                raw = F.col(col)
            value = round_half_up_4(raw)
            has = raw.isNotNull()
        elif k.kind == "solvency":
            value = safe_ratio(F.col(f"{col}__assets"), F.col(f"{col}__liabilities"))
            has = F.lit(True)
        elif k.kind == "liquidity":
            # A fixed placeholder ratio: 1 in every month that has a document.
            value = F.lit(1).cast(KPI_VALUE)
            has = F.lit(True)
        else:
            numerator = values.get(_col_name(k.numerator or ""), F.lit(None).cast(KPI_VALUE))
            denominator = values.get(_col_name(MARGIN_DENOMINATOR), F.lit(None).cast(KPI_VALUE))
            value = safe_ratio(numerator, denominator, factor=100)
            has = any_before
        values[col] = value.cast(KPI_VALUE)
        present[col] = has
        any_before = any_before | has
    return sums.select(
        F.col("period_id").cast("int").alias("period_id"),
        *[values[c].alias(c) for c in values],
        *[present[c].alias(f"has_{c}") for c in present],
    )


def kpidata(history: DataFrame, config: LedgerConfig) -> DataFrame:
    """The stored KPI table: id, kpi_id, period_id, value.

    ids run from 1 in catalogue order, then by period.
    """
    return kpidata_from_sums(kpi_partial_sums(history, config), config, history.sparkSession)


def kpidata_from_sums(sums: DataFrame, config: LedgerConfig, spark: SparkSession) -> DataFrame:
    """The KPI table from per-month sums (see :func:`kpi_partial_sums`)."""
    wide = kpi_wide_from_sums(sums, config)
    entries = []
    for order, k in enumerate(KPI_CATALOGUE):
        if not config.enabled(k.name):
            continue
        col = _col_name(k.name)
        entries.append(
            F.struct(
                F.lit(order).alias("kpi_order"),
                F.lit(k.kpi_id).alias("kpi_id"),
                F.col(col).alias("value"),
                F.col(f"has_{col}").alias("present"),
            )
        )
    if not entries:
        schema = "id bigint, kpi_id string, period_id int, value decimal(22,4)"
        return spark.createDataFrame([], schema)
    long = wide.select("period_id", F.inline(F.array(*entries))).filter(F.col("present"))
    # At most 14 rows per month, so one ordered window numbers them without a second pass.
    in_order = Window.orderBy("kpi_order", "period_id")
    return long.select(
        F.row_number().over(in_order).cast("bigint").alias("id"),
        "kpi_id",
        F.col("period_id").cast("int").alias("period_id"),
        F.col("value").cast(KPI_VALUE).alias("value"),
    )


def kpi_rows(kpi_table: DataFrame, name: str) -> DataFrame:
    """Rows of one KPI: kpi_id, period_id, value."""
    return kpi_table.filter(F.col("kpi_id") == KPI_BY_NAME[name].kpi_id).select(*KPI_COLUMNS)


def kpi_catalog(spark: SparkSession, names: dict[str, str] | None = None) -> DataFrame:
    """The 14 KPI ids with display name and unit (a fixed 14-row relation)."""
    names = names or {}
    rows = [(k.kpi_id, names.get(k.kpi_id, k.title), k.unit) for k in KPI_CATALOGUE]
    schema = T.StructType(
        [
            T.StructField("id", T.StringType(), False),
            T.StructField("name", T.StringType(), False),
            T.StructField("unit", T.StringType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


def kpi_report(kpi_table: DataFrame, catalog: DataFrame) -> DataFrame:
    """Stored KPI values with name, unit, month-end date and last year's value (0 when absent)."""
    cat = F.broadcast(
        catalog.select(F.col("id").alias("kpi_id"), F.col("name").alias("kpi_name"), F.col("unit").alias("kpi_unit"))
    )
    prior = Window.partitionBy("kpi_id").orderBy("period_id").rangeBetween(-100, -100)
    joined = kpi_table.join(cat, "kpi_id", "inner")
    return joined.select(
        *period_columns("period_id"),
        month_end(F.col("period_id")).alias("dt"),
        "kpi_id",
        "kpi_name",
        "kpi_unit",
        F.col("value").cast(KPI_VALUE).alias("value"),
        F.coalesce(F.sum("value").over(prior), F.lit(0)).cast(KPI_VALUE).alias("value1"),
    )


def kpi_period_matrix(kpi_table: DataFrame) -> DataFrame:
    """Dashboard layout: one row per month, one column per KPI."""
    cols = [
        F.max(F.when(F.col("kpi_id") == k.kpi_id, F.col("value"))).cast(KPI_VALUE).alias(_col_name(k.name))
        for k in KPI_CATALOGUE
    ]
    return kpi_table.groupBy(F.col("period_id").cast("int").alias("period_id")).agg(*cols)
