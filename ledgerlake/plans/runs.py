"""Ready-made runs: one function per report, table or check over a folder of extracts.

Each function takes a SparkSession and the folder holding the five extracts
(``journal_extract``, ``account_extract``, ``party_extract``,
``ledger_extract``, ``party_line_extract``, as Parquet) and returns a lazy
DataFrame. Runs named after a model table, the quarantine and the KPI runs also
write their table and return it as stored. They all use :data:`STANDARD_CONFIG`: fiscal year 2020 left out
of the import, costs on class 6 and revenue on class 7, and the default
account ranges of every KPI.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.config import DEFAULT_KPI_SETTINGS, KpiSetting, LedgerConfig
from ledgerlake.functions.ledger import prefix_predicate
from ledgerlake.operators import analytics, cash_flow, payables, receivables, vat
from ledgerlake.operators.enrich import history_report as history_report_of
from ledgerlake.operators.kpis import kpi_period_matrix as _matrix
from ledgerlake.operators.kpis import kpi_rows
from ledgerlake.operators.reports import supplier_report as supplier_report_of
from ledgerlake.plans.group import consolidate, group_movements
from ledgerlake.plans.model import Model, build_model
from ledgerlake.plans.storage import TableStore, work_root
from ledgerlake.plans.stored import StoredModel, report_summary
from ledgerlake.sources.extracts import LEDGER_LINES, PARTY_LINES, Extracts, extract_path, scan_lines

STANDARD_CONFIG = LedgerConfig(excluded_years=(2020,))

# A company that books financial charges (65) apart, sells on 70 and 71 and settles taxes on 41 and 45.
OWN_RANGES = LedgerConfig(
    excluded_years=(2020,),
    cost_filter="account_id like '6%' and account_id not like '65%'",
    revenue_filter=prefix_predicate("7"),
    kpis={
        **DEFAULT_KPI_SETTINGS,
        "cost.overhead": KpiSetting(filter=prefix_predicate("61", "64")),
        "profit.gross": KpiSetting(filter=prefix_predicate("70", "71", "60")),
        "profit.addedvalue": KpiSetting(filter=prefix_predicate("7", "60", "61", "64")),
        "revenue.sales": KpiSetting(filter=prefix_predicate("70", "71")),
        "revenue.other": KpiSetting(filter=prefix_predicate("72", "74")),
        "solvency": KpiSetting(assets=prefix_predicate("40", "41"), liabilities=prefix_predicate("44", "45")),
    },
)

# Reporting date of the open-item ageing and the dunning list.
AGEING_DATE = "2024-12-31"


def standard_model(spark: SparkSession, source_dir: str, config: LedgerConfig = STANDARD_CONFIG) -> Model:
    """The ledger model of the extracts in ``source_dir``."""
    return build_model(Extracts.from_dir(spark, source_dir), config)


def _stored(df: DataFrame, table: str) -> DataFrame:
    """Write ``df`` as the current contents of ``table`` in the work folder, and read it from there."""
    store = TableStore(df.sparkSession, work_root(df.sparkSession, f"tables/{table}"))
    manifest = store.commit({"tables": {table: store.write_table(df, table)}})
    return store.read_table(manifest, table)


# Scans and dimensions -------------------------------------------------------------------


def ledger_extract_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    return scan_lines(spark, extract_path(source_dir, LEDGER_LINES), LEDGER_LINES)


def party_line_extract_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    return scan_lines(spark, extract_path(source_dir, PARTY_LINES), PARTY_LINES)


def journal_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(standard_model(spark, source_dir).journals, "journal")


def account_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(standard_model(spark, source_dir).accounts, "account")


def party_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(standard_model(spark, source_dir).parties, "party")


# Model tables and checks ----------------------------------------------------------------


def document_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(standard_model(spark, source_dir).document_table(), "document")


def history_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return standard_model(spark, source_dir).history_table()


def quarantined_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(standard_model(spark, source_dir).quarantine, "quarantine")


def load_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return standard_model(spark, source_dir).load_counts()


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return standard_model(spark, source_dir).duplicate_keys()


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    return standard_model(spark, source_dir).orphan_references()


# Reports --------------------------------------------------------------------------------


def history_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return standard_model(spark, source_dir).history_report


def cost_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return standard_model(spark, source_dir).cost_report


def revenue_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return standard_model(spark, source_dir).revenue_report


def profit_loss_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return standard_model(spark, source_dir).profit_loss_report


def party_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return standard_model(spark, source_dir).party_report


def customer_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return standard_model(spark, source_dir).customer_report


def supplier_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return standard_model(spark, source_dir).supplier_report


def account_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return standard_model(spark, source_dir).account_totals


def balance_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return standard_model(spark, source_dir).balance_report


# KPIs -----------------------------------------------------------------------------------


def kpi_calculation(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(standard_model(spark, source_dir).kpidata, "kpidata")


def kpi_calculation_selected(spark: SparkSession, source_dir: str) -> DataFrame:
    """KPIs with turnover (revenue.sales) switched off: margins keep their rows, all NULL."""
    config = STANDARD_CONFIG.with_kpi("revenue.sales", enabled=False)
    return _stored(standard_model(spark, source_dir, config).kpidata, "kpidata_selected")


def kpi_custom_filters(spark: SparkSession, source_dir: str) -> DataFrame:
    """KPIs of a company with its own account ranges, such as turnover on classes 70 and 71."""
    return _stored(standard_model(spark, source_dir, OWN_RANGES).kpidata, "kpidata_own_ranges")


def kpi_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return standard_model(spark, source_dir).kpi_report


def kpi_period_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return _matrix(standard_model(spark, source_dir).kpidata)


def _kpi(name: str):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        return kpi_rows(standard_model(spark, source_dir).kpidata, name)

    run.__name__ = "kpi_" + name.replace(".", "_")
    run.__doc__ = f"Monthly rows of the KPI financial.{name}."
    return run


kpi_cost_total = _kpi("cost.total")
kpi_cost_sales = _kpi("cost.sales")
kpi_cost_overhead = _kpi("cost.overhead")
kpi_cost_staff = _kpi("cost.staff")
kpi_profit_gross = _kpi("profit.gross")
kpi_profit_net = _kpi("profit.net")
kpi_added_value = _kpi("profit.addedvalue")
kpi_revenue_total = _kpi("revenue.total")
kpi_revenue_sales = _kpi("revenue.sales")
kpi_revenue_other = _kpi("revenue.other")
kpi_solvency = _kpi("solvency")
kpi_liquidity = _kpi("liquidity")
kpi_margin_gross = _kpi("margin.gross")
kpi_margin_net = _kpi("margin.net")


# Analytics ------------------------------------------------------------------------------


def open_items_ageing(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.open_items_ageing(standard_model(spark, source_dir).party_report, AGEING_DATE)


def open_items_by_party(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.open_items_by_party(standard_model(spark, source_dir).party_report)


def daily_bank_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.daily_bank_balance(standard_model(spark, source_dir).history_report)


def balance_by_class(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.balance_by_class(standard_model(spark, source_dir).balance_report)


def monthly_profit_loss(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.monthly_profit_loss(standard_model(spark, source_dir).profit_loss_report)


def profit_loss_by_class(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.profit_loss_by_class(standard_model(spark, source_dir).profit_loss_report)


def party_period_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.party_period_balances(standard_model(spark, source_dir).party_report)


def tally_group_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.tally_group_balance(standard_model(spark, source_dir).party_report)


def unbalanced_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    m = standard_model(spark, source_dir)
    return analytics.unbalanced_documents(m.lines, m.documents)


def journal_period_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    m = standard_model(spark, source_dir)
    return analytics.journal_period_activity(m.document_headers, m.lines, m.journals)


def account_ytd_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.account_ytd_balance(standard_model(spark, source_dir).account_totals)


def quarterly_account_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.quarterly_account_totals(standard_model(spark, source_dir).account_totals)


def annual_trial_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    m = standard_model(spark, source_dir)
    return analytics.annual_trial_balance(m.account_totals, m.accounts)


def top_customers_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    m = standard_model(spark, source_dir)
    return analytics.top_parties_by_revenue(m.revenue_report, m.parties)


def balance_prior_year_full(spark: SparkSession, source_dir: str) -> DataFrame:
    m = standard_model(spark, source_dir)
    return analytics.balance_prior_year_full(m.account_totals, m.document_headers)


def period_date_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.period_date_mismatch(standard_model(spark, source_dir).documents)


def unknown_journal_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    m = standard_model(spark, source_dir)
    return analytics.unknown_journal_documents(m.document_headers, m.lines, m.journals)


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.repeated_lines(ledger_extract_scan(spark, source_dir), party_line_extract_scan(spark, source_dir))


def late_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.late_lines(standard_model(spark, source_dir).lines)


def customer_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    m = standard_model(spark, source_dir)
    return analytics.customer_statement(m.numbered_lines, m.parties)


def _customer_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    m = standard_model(spark, source_dir)
    return receivables.customer_lines(m.numbered_lines, m.journals, m.accounts, m.parties)


def payment_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which open payment pays which open invoice, oldest first."""
    columns = ["id", "party_id", "dt", "debit", "credit", "tallied"]
    return receivables.payment_allocation(_stored(_customer_lines(spark, source_dir).select(*columns), "customer_lines"))


def party_dunning(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overdue customer invoices with the customer's last payment."""
    return receivables.party_dunning(_customer_lines(spark, source_dir), AGEING_DATE)


def vat_position(spark: SparkSession, source_dir: str) -> DataFrame:
    return vat.vat_position(standard_model(spark, source_dir).history_report)


def subledger_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.subledger_reconciliation(standard_model(spark, source_dir).history_report)


def unused_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    m = standard_model(spark, source_dir)
    return analytics.unused_accounts(m.accounts, m.lines)


# Jobs that write ---------------------------------------------------------------------


def _store_root(spark: SparkSession, kind: str, source_dir: str) -> str:
    import hashlib

    from ledgerlake.plans.storage import work_root

    digest = hashlib.sha256(source_dir.encode()).hexdigest()[:16]
    return work_root(spark, f"ledgerlake/{kind}/{digest}")


def model_store(spark: SparkSession, source_dir: str) -> str:
    """Where the standard run keeps the stored model of a source folder."""
    return _store_root(spark, "model", source_dir)


def ledger_import(spark: SparkSession, source_dir: str) -> DataFrame:
    """Import the extracts into the stored model and return its history table.

    A rerun after a stop resumes: finished tables are reused, the rest redone.
    """
    from ledgerlake.plans.importer import import_ledger, stored_table

    root = model_store(spark, source_dir)
    import_ledger(spark, source_dir, root, STANDARD_CONFIG)
    return stored_table(spark, root, "history")


def ledger_import_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Import the books held in the CSV files of ``csv_export`` and return their enriched history report."""
    from ledgerlake.plans.csv_import import import_csv_files

    root = _store_root(spark, "csv_model", source_dir)
    path = f"{source_dir}/csv_export.parquet"
    identity = TableStore(spark, root).fingerprint([path])
    manifest = import_csv_files(spark, spark.read.parquet(path), root, STANDARD_CONFIG, identity)
    return StoredModel(spark, root, STANDARD_CONFIG, manifest).history_report


def stored_model(spark: SparkSession, source_dir: str) -> StoredModel:
    """Import the extracts, unless that is done, and open the stored model."""
    from ledgerlake.plans.importer import import_ledger

    root = model_store(spark, source_dir)
    return StoredModel(spark, root, STANDARD_CONFIG, import_ledger(spark, source_dir, root, STANDARD_CONFIG))


def stored_model_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and sums per month of all nine reports, served by name from the stored model."""
    return report_summary(stored_model(spark, source_dir), spark)


def cash_flow_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which account classes the money came from and went to, per month."""
    stored = stored_model(spark, source_dir)
    return cash_flow.cash_flow_statement(stored.headed_lines, stored.accounts)


def customer_vat_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly VAT listing; sales documents without a single customer are stored apart as ``unlisted_sales``."""
    stored = stored_model(spark, source_dir)
    documents = _stored(vat.sales_documents(stored.headed_lines, stored.journals, stored.parties), "sales_documents")
    _stored(documents.where("party_id is null and has_amounts"), "unlisted_sales")
    return vat.customer_vat_listing(documents, stored.parties)


def double_booked_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Supplier invoices that look booked twice within 30 days."""
    stored = stored_model(spark, source_dir)
    lines = stored.headed_lines.withColumn("description", F.lit(None).cast("string"))  # no description is compared
    rows = history_report_of(lines, stored.journals, stored.accounts, stored.parties, carry=("document_id",))
    return payables.double_booked_invoices(supplier_report_of(rows))


def group_consolidation(spark: SparkSession, source_dir: str) -> DataFrame:
    """One stored model of two companies, and the group's monthly movements by account class."""
    ledger_import_csv(spark, source_dir)
    companies = {
        "main": stored_model(spark, source_dir),
        "second": StoredModel(spark, _store_root(spark, "csv_model", source_dir), STANDARD_CONFIG),
    }
    root = _store_root(spark, "group", source_dir)
    return group_movements(TableStore(spark, root), consolidate(spark, root, companies), list(companies))


def report_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the history and balance reports by fiscal year; rows per written partition."""
    from ledgerlake.plans.export import export_reports, exported_partition_counts

    m = standard_model(spark, source_dir)
    folders = export_reports(
        spark,
        _store_root(spark, "export", source_dir),
        {"history": m.history_report, "balance": m.balance_report},
    )
    return exported_partition_counts(spark, folders)
