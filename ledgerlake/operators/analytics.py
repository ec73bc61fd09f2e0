"""Analytical reports built on the ledger model.

Every report is a grouped aggregate (combined map-side) or a window over
already-aggregated rows. Running balances over raw lines, where one party
or account may hold a large share of all lines, go through
:func:`running_total`, which never puts one key's lines in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.ledger import TOTAL, period_quarter
from ledgerlake.operators.lines import LEDGER, PARTY

# Age bands of open items, in days, with inclusive bounds.
AGE_BANDS = (("0-30", 30), ("31-60", 60), ("61-90", 90), ("91-180", 180))
OVER_LAST_BAND = "over_180"

# Rows of one key per chunk when running totals are computed chunk-wise.
CHUNK_BITS = 16


def _tsum(c: Column | str) -> Column:
    return F.sum(c).cast(TOTAL)


def _net(df_debit: str = "debit", df_credit: str = "credit") -> Column:
    return F.col(df_debit) - F.col(df_credit)


def running_total(
    df: DataFrame,
    by: list[str],
    order: str,
    tiebreak: str,
    value: Column,
    out: str,
) -> DataFrame:
    """Running sum of ``value`` per ``by`` in ``(order, tiebreak)`` order.

    ``tiebreak`` is a bigint unique within ``by``. Lines are cut into chunks
    of (order value, tiebreak >> 16); chunk sums get prefix offsets through a
    window over the small chunk table, and each chunk adds its own running
    sum. The chunk join and the in-chunk window share one partitioning.
    """
    chunked = df.withColumn("_rt_value", value).withColumn("_rt_chunk", F.shiftright(F.col(tiebreak), CHUNK_BITS))
    keys = by + [order, "_rt_chunk"]
    chunk_sums = chunked.groupBy(*keys).agg(F.sum("_rt_value").alias("_rt_chunk_sum"))
    before = Window.partitionBy(*by).orderBy(order, "_rt_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunk_sums.select(*keys, F.coalesce(F.sum("_rt_chunk_sum").over(before), F.lit(0)).alias("_rt_offset"))
    within = Window.partitionBy(*keys).orderBy(tiebreak).rowsBetween(Window.unboundedPreceding, 0)
    return (
        chunked.join(offsets, keys, "inner")
        .withColumn(out, (F.col("_rt_offset") + F.sum("_rt_value").over(within)).cast(TOTAL))
        .drop("_rt_value", "_rt_chunk", "_rt_offset")
    )


def open_items(party_report: DataFrame) -> DataFrame:
    """Party lines not yet matched (HSTATUS not exactly 'T')."""
    return party_report.filter(~F.col("tallied"))


def open_items_by_party(party_report: DataFrame) -> DataFrame:
    """Per party: number and net amount (debit - credit) of its unmatched lines."""
    return (
        open_items(party_report)
        .groupBy("party_id", "party_name", "party_customer", "party_supplier")
        .agg(F.count(F.lit(1)).cast("bigint").alias("open_lines"), _tsum(_net()).alias("open_balance"))
    )


def age_bucket(age_days: Column) -> Column:
    expr = None
    for name, upper in AGE_BANDS:
        expr = F.when(age_days <= upper, name) if expr is None else expr.when(age_days <= upper, name)
    return expr.otherwise(OVER_LAST_BAND)


def open_items_ageing(party_report: DataFrame, as_of: str) -> DataFrame:
    """Unmatched party lines dated on or before ``as_of``, by party and age band."""
    report_date = F.to_date(F.lit(as_of))
    items = open_items(party_report).filter(F.col("dt") <= report_date)
    aged = items.withColumn("bucket", age_bucket(F.datediff(report_date, F.col("dt"))))
    return aged.groupBy("party_id", "bucket", "party_customer", "party_supplier").agg(
        F.count(F.lit(1)).cast("bigint").alias("open_lines"), _tsum(_net()).alias("open_balance")
    )


def daily_bank_balance(history_report: DataFrame, bank_prefix: str = "55") -> DataFrame:
    """Per bank account and document date: movements and closing balance."""
    bank = history_report.filter(F.col("account_id").startswith(bank_prefix))
    days = bank.groupBy("account_id", "dt").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum("debit").alias("d"),
        F.sum("credit").alias("c"),
    )
    # One row per account and day: the window holds at most one row per calendar day.
    upto = Window.partitionBy("account_id").orderBy("dt").rowsBetween(Window.unboundedPreceding, 0)
    return days.select(
        "account_id",
        "dt",
        "lines",
        F.col("d").cast(TOTAL).alias("day_debit"),
        F.col("c").cast(TOTAL).alias("day_credit"),
        (F.col("d") - F.col("c")).cast(TOTAL).alias("day_net"),
        F.sum(F.col("d") - F.col("c")).over(upto).cast(TOTAL).alias("closing_balance"),
    )


def balance_by_class(balance_report: DataFrame) -> DataFrame:
    """Monthly movements rolled up to the class codes of levels 1, 2 and 3."""
    parts = []
    for n in (1, 2, 3):
        parts.append(
            balance_report.select(
                "period_id",
                F.lit(n).alias("class_level"),
                F.col(f"account_class{n}").alias("class_code"),
                F.col(f"account_class{n}_name").alias("class_name"),
                "debit",
                "credit",
                "debit_credit",
                "balance",
            )
        )
    stacked = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return stacked.groupBy("period_id", "class_level", "class_code").agg(
        F.max("class_name").alias("class_name"),
        _tsum("debit").alias("debit"),
        _tsum("credit").alias("credit"),
        _tsum("debit_credit").alias("debit_credit"),
        _tsum("balance").alias("balance"),
    )


def monthly_profit_loss(profit_loss: DataFrame) -> DataFrame:
    """Per month: cost, revenue and net result of the P&L view."""
    sums = profit_loss.groupBy("period_id").agg(
        F.sum("amount_cost").alias("c"), F.sum("amount_revenue").alias("r")
    )
    return sums.select(
        "period_id",
        F.col("c").cast(TOTAL).alias("cost"),
        F.col("r").cast(TOTAL).alias("revenue"),
        (F.col("r") - F.col("c")).cast(TOTAL).alias("net"),
    )


def profit_loss_by_class(profit_loss: DataFrame) -> DataFrame:
    """Per fiscal year and two-character account class: cost, revenue and net."""
    sums = profit_loss.groupBy("period_year", "account_class2", "account_class2_name").agg(
        F.sum("amount_cost").alias("c"), F.sum("amount_revenue").alias("r")
    )
    return sums.select(
        "period_year",
        "account_class2",
        "account_class2_name",
        F.col("c").cast(TOTAL).alias("cost"),
        F.col("r").cast(TOTAL).alias("revenue"),
        (F.col("r") - F.col("c")).cast(TOTAL).alias("net"),
    )


def party_period_balances(party_report: DataFrame) -> DataFrame:
    """Per party and month: lines, debit, credit and net of its sub-ledger lines."""
    sums = party_report.groupBy("party_id", "period_id", "party_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"), F.sum("debit").alias("d"), F.sum("credit").alias("c")
    )
    return sums.select(
        "party_id",
        "period_id",
        "party_name",
        "lines",
        F.col("d").cast(TOTAL).alias("debit"),
        F.col("c").cast(TOTAL).alias("credit"),
        (F.col("d") - F.col("c")).cast(TOTAL).alias("net"),
    )


def tally_group_balance(party_report: DataFrame) -> DataFrame:
    """Per party and match number: lines, matched lines, debit, credit and net."""
    sums = party_report.filter(F.col("tally_number").isNotNull()).groupBy("party_id", "tally_number").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count(F.when(F.col("tallied"), 1)).cast("bigint").alias("tallied_lines"),
        F.sum("debit").alias("d"),
        F.sum("credit").alias("c"),
    )
    return sums.select(
        "party_id",
        "tally_number",
        "lines",
        "tallied_lines",
        F.col("d").cast(TOTAL).alias("debit"),
        F.col("c").cast(TOTAL).alias("credit"),
        (F.col("d") - F.col("c")).cast(TOTAL).alias("net"),
    )


def unbalanced_documents(lines: DataFrame, document_table: DataFrame) -> DataFrame:
    """Documents whose ledger-line debits and credits differ.

    Sums are taken per document on the lines (which carry their document's
    key), and only the few unbalanced documents meet the document table.
    """
    sums = (
        lines.filter(F.col("account_id").isNotNull())
        .groupBy("doc_origin", "doc_seq")
        .agg(F.sum("debit").alias("d"), F.sum("credit").alias("c"))
        .filter(F.col("d") != F.col("c"))
    )
    docs = document_table.select(F.col("id").alias("document_id"), "doc_origin", "doc_seq", "period_id", "journal_id", "number")
    return sums.join(docs, ["doc_origin", "doc_seq"], "inner").select(
        "document_id",
        "period_id",
        "journal_id",
        "number",
        F.col("d").cast(TOTAL).alias("debit"),
        F.col("c").cast(TOTAL).alias("credit"),
        (F.col("d") - F.col("c")).cast(TOTAL).alias("difference"),
    )


def journal_period_activity(document_headers: DataFrame, lines: DataFrame, journal_table: DataFrame) -> DataFrame:
    """Per month and journal: documents, ledger and party lines, ledger debit and credit."""
    docs = document_headers.groupBy("period_id", "journal_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("documents")
    )
    is_ledger = F.col("account_id").isNotNull()
    line_sums = lines.groupBy("period_id", "journal_id").agg(
        F.count(F.when(is_ledger, 1)).cast("bigint").alias("ledger_lines"),
        F.count(F.when(~is_ledger, 1)).cast("bigint").alias("party_lines"),
        F.sum(F.when(is_ledger, F.col("debit"))).alias("d"),
        F.sum(F.when(is_ledger, F.col("credit"))).alias("c"),
    )
    names = journal_table.select(F.col("id").alias("journal_id"), F.col("name").alias("journal_name"))
    zero = F.lit(0).cast(TOTAL)
    return (
        docs.join(line_sums, ["period_id", "journal_id"], "left")
        .join(names, "journal_id", "left")
        .select(
            "period_id",
            "journal_id",
            "journal_name",
            "documents",
            F.coalesce(F.col("ledger_lines"), F.lit(0)).cast("bigint").alias("ledger_lines"),
            F.coalesce(F.col("party_lines"), F.lit(0)).cast("bigint").alias("party_lines"),
            F.coalesce(F.col("d").cast(TOTAL), zero).alias("debit"),
            F.coalesce(F.col("c").cast(TOTAL), zero).alias("credit"),
        )
    )


def account_ytd_balance(totals: DataFrame) -> DataFrame:
    """Monthly debit - credit per account with its running sum within the fiscal year."""
    year = F.floor(F.col("period_id") / 100)
    ytd = Window.partitionBy("account_id", year).orderBy("period_id").rowsBetween(Window.unboundedPreceding, 0)
    return totals.select(
        "period_id",
        "account_id",
        "debit_credit",
        F.sum("debit_credit").over(ytd).cast(TOTAL).alias("ytd_debit_credit"),
    )


def quarterly_account_totals(totals: DataFrame) -> DataFrame:
    """Account movements per quarter in the ledger's own quarter numbering."""
    return (
        totals.withColumns(
            {
                "period_quarter": period_quarter(F.col("period_id")),
                "period_year": F.floor(F.col("period_id") / 100).cast("int"),
            }
        )
        .groupBy("period_quarter", "account_id", "period_year")
        .agg(_tsum("debit").alias("debit"), _tsum("credit").alias("credit"), _tsum("debit_credit").alias("debit_credit"))
    )


def annual_trial_balance(totals: DataFrame, account_table: DataFrame) -> DataFrame:
    """Per fiscal year and account: debit, credit and net movement."""
    yearly = (
        totals.withColumn("period_year", F.floor(F.col("period_id") / 100).cast("int"))
        .groupBy("period_year", "account_id")
        .agg(F.sum("debit").alias("d"), F.sum("credit").alias("c"))
    )
    names = account_table.select(F.col("id").alias("account_id"), F.col("name").alias("account_name"))
    return yearly.join(names, "account_id", "left").select(
        "period_year",
        "account_id",
        "account_name",
        F.col("d").cast(TOTAL).alias("debit"),
        F.col("c").cast(TOTAL).alias("credit"),
        (F.col("d") - F.col("c")).cast(TOTAL).alias("debit_credit"),
    )


def top_parties_by_revenue(revenue_report: DataFrame, party_table: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` parties by revenue in each fiscal year, ties to the smaller id.

    The rank filter over a per-year window is planned with a partial group
    limit before the shuffle, so only ``top`` rows per year and task move.
    """
    revenue = (
        revenue_report.filter(F.col("party_id").isNotNull() & (F.col("party_id") != ""))
        .groupBy("period_year", "party_id")
        .agg(_tsum("amount_revenue").alias("revenue"))
    )
    ranking = Window.partitionBy("period_year").orderBy(F.col("revenue").desc(), F.col("party_id").asc())
    ranked = revenue.withColumn("rank", F.row_number().over(ranking).cast("int")).filter(F.col("rank") <= top)
    names = party_table.select(F.col("id").alias("party_id"), F.col("name").alias("party_name"))
    return ranked.join(names, "party_id", "left").select("period_year", "rank", "party_id", "party_name", "revenue")


def balance_prior_year_full(totals: DataFrame, document_headers: DataFrame) -> DataFrame:
    """Year-on-year monthly movements, keeping accounts that moved only a year earlier."""
    doc_years = document_headers.select(F.floor(F.col("period_id") / 100).cast("int").alias("_year")).distinct()
    current = totals.select("period_id", "account_id", F.col("debit_credit").alias("dc"))
    shifted = totals.select(
        (F.col("period_id") + 100).cast("int").alias("period_id"),
        "account_id",
        F.col("debit_credit").alias("dc1"),
    )
    shifted = shifted.join(
        doc_years, F.floor(shifted["period_id"] / 100).cast("int") == doc_years["_year"], "left_semi"
    )
    zero = F.lit(0).cast(TOTAL)
    return current.join(shifted, ["period_id", "account_id"], "full_outer").select(
        F.col("period_id").cast("int").alias("period_id"),
        "account_id",
        F.coalesce(F.col("dc"), zero).cast(TOTAL).alias("debit_credit"),
        F.coalesce(F.col("dc1"), zero).cast(TOTAL).alias("debit_credit1"),
    )


def period_date_mismatch(document_table: DataFrame) -> DataFrame:
    """Documents whose fiscal period differs from the month of their date."""
    date_period = F.year("dt") * 100 + F.month("dt")
    return document_table.filter(F.col("period_id") != date_period).select(
        F.col("id").alias("document_id"), "period_id", "dt", "journal_id", "number"
    )


def unknown_journal_documents(document_headers: DataFrame, lines: DataFrame, journal_table: DataFrame) -> DataFrame:
    """Per journal id missing from the journal list: its documents and their lines."""
    known = journal_table.select(F.col("id").alias("journal_id"))
    docs = (
        document_headers.join(known, "journal_id", "left_anti")
        .groupBy("journal_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("documents"))
    )
    line_counts = (
        lines.join(known, "journal_id", "left_anti")
        .groupBy("journal_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
    )
    return docs.join(line_counts, "journal_id", "left").select(
        "journal_id", "documents", F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines")
    )


def repeated_rows(scan: DataFrame) -> DataFrame:
    """Groups of two or more rows equal in every text field (seq and export time ignored).

    Rows are grouped by the SHA-256 digest of their fields, so each row is moved once
    and only its digest and ``seq`` are, however long its texts are and however many
    rows repeat. The length before each field keeps ('a', 'bc') and ('ab', 'c') apart.
    """
    fields = [F.col(c).cast("string") for c in scan.columns if c not in ("seq", "exported_at")]
    parts = [F.coalesce(F.concat(F.length(f).cast("string"), F.lit(":"), f), F.lit("-")) for f in fields]
    return (
        scan.groupBy(F.unhex(F.sha2(F.concat(*parts), 256)).alias("digest"))
        .agg(F.min("seq").alias("first_seq"), F.count(F.lit(1)).cast("bigint").alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select("first_seq", "occurrences")
    )


def repeated_lines(ledger_scan: DataFrame, party_scan: DataFrame) -> DataFrame:
    """Rows exported more than once, per line extract."""
    return (
        repeated_rows(ledger_scan)
        .select(F.lit("ledger").alias("extract"), "first_seq", "occurrences")
        .unionByName(repeated_rows(party_scan).select(F.lit("party").alias("extract"), "first_seq", "occurrences"))
    )


def late_lines(lines: DataFrame, max_days: int = 30) -> DataFrame:
    """Lines exported more than ``max_days`` whole days after their document's opener."""
    attached = lines.filter(F.col("doc_origin") == LEDGER)
    micros_per_day = 86_400_000_000
    lag = F.floor(
        (F.unix_micros(F.col("exported_at")) - F.unix_micros(F.col("opener_exported_at"))) / F.lit(micros_per_day)
    ).cast("int")
    return (
        attached.withColumn("lag_days", lag)
        .filter(F.col("lag_days") > max_days)
        .select(
            F.when(F.col("origin") == LEDGER, "ledger").otherwise("party").alias("extract"),
            "seq",
            F.col("doc_seq").alias("opener_seq"),
            "lag_days",
        )
    )


def customer_statement(numbered_lines: DataFrame, party_table: DataFrame) -> DataFrame:
    """Customer sub-ledger lines in date order with a running balance per customer.

    ``numbered_lines`` are the kept lines with their line ``id``; each carries
    its document's date and number already.
    """
    customers = party_table.filter(F.col("customer")).select(F.col("id").alias("party_id"))
    statement = (
        numbered_lines.filter(F.col("origin") == PARTY)
        .select(F.col("id").alias("line_id"), "party_id", "dt", "number", "debit", "credit")
        .join(customers, "party_id", "left_semi")
    )
    running = running_total(
        statement,
        by=["party_id"],
        order="dt",
        tiebreak="line_id",
        value=F.col("debit") - F.col("credit"),
        out="running_balance",
    )
    return running.select("line_id", "party_id", "dt", "number", "debit", "credit", "running_balance")


def subledger_reconciliation(history_report: DataFrame, receivable_prefix: str = "40", payable_prefix: str = "44") -> DataFrame:
    """Per month: customer and supplier sub-ledgers against their control accounts."""
    is_party_line = F.col("account_id").isNull() & F.col("party_id").isNotNull()
    net = F.col("debit") - F.col("credit")
    cust = is_party_line & F.coalesce(F.col("party_customer"), F.lit(False))
    supp = is_party_line & F.coalesce(F.col("party_supplier"), F.lit(False))
    recv = F.coalesce(F.col("account_id").startswith(receivable_prefix), F.lit(False))
    pay = F.coalesce(F.col("account_id").startswith(payable_prefix), F.lit(False))
    sums = history_report.groupBy("period_id").agg(
        F.sum(F.when(cust, net)).alias("cust_sub"),
        F.sum(F.when(recv, net)).alias("cust_ctl"),
        F.sum(F.when(supp, net)).alias("supp_sub"),
        F.sum(F.when(pay, net)).alias("supp_ctl"),
    )
    sides = F.array(
        F.struct(F.lit("customer").alias("side"), F.col("cust_sub").alias("sub"), F.col("cust_ctl").alias("ctl")),
        F.struct(F.lit("supplier").alias("side"), F.col("supp_sub").alias("sub"), F.col("supp_ctl").alias("ctl")),
    )
    zero = F.lit(0).cast(TOTAL)
    long = sums.select("period_id", F.inline(sides)).filter(F.col("sub").isNotNull() | F.col("ctl").isNotNull())
    return long.select(
        "period_id",
        "side",
        F.coalesce(F.col("sub").cast(TOTAL), zero).alias("subledger"),
        F.coalesce(F.col("ctl").cast(TOTAL), zero).alias("control"),
        (F.coalesce(F.col("sub"), zero) - F.coalesce(F.col("ctl"), zero)).cast(TOTAL).alias("difference"),
    )


def unused_accounts(account_table: DataFrame, lines: DataFrame) -> DataFrame:
    """Detail (non-header) accounts that no kept ledger line uses."""
    used = lines.filter(F.col("account_id").isNotNull()).select(F.col("account_id").alias("id")).distinct()
    return (
        account_table.filter(~F.col("header"))
        .join(used, "id", "left_anti")
        .select(F.col("id").alias("account_id"), "name", "category")
    )
