"""The ledger model: every table and report of one run, as lazy DataFrames.

``build_model`` wires the operators together. Nothing runs until a result
is written or collected; each property is a logical plan that Catalyst
optimises as a whole, so a report only scans the columns it needs.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property
from typing import Optional

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from ledgerlake.config import LedgerConfig
from ledgerlake.operators import checks, dimensions, kpis, lines, reports
from ledgerlake.operators.enrich import history_report, with_accounts
from ledgerlake.sources.extracts import Extracts, load_counts


#: Report names and the views that ``spark.sql`` reads them by.
REPORT_VIEWS = {
    "history_report": "v_history",
    "cost_report": "v_history_cost",
    "revenue_report": "v_history_revenue",
    "profit_loss_report": "v_history_profit_loss",
    "party_report": "v_history_party",
    "customer_report": "v_history_customer",
    "supplier_report": "v_history_supplier",
    "balance_report": "v_balance",
    "kpi_report": "v_kpi",
}


class Reports:
    """The nine reports over lines, dimensions and KPI values, wherever these come from.

    Subclasses give ``config``, ``lines``, ``journals``, ``accounts``, ``parties``,
    ``kpidata`` and ``kpi_catalog()``.
    """

    @cached_property
    def history_report(self) -> DataFrame:
        return history_report(self.lines, self.journals, self.accounts, self.parties)

    def kpi_sums(self, *by: str) -> DataFrame:
        """Additive sums behind the KPIs per month, and per extra line column in ``by``.

        The party list grows with the lines, so it is only joined if a filter of the KPIs reads it.
        """
        lines = self.lines
        without_parties = with_accounts(lines, self.journals, self.accounts, carry=by)
        try:
            return kpis.kpi_partial_sums(without_parties, self.config, *by)
        except AnalysisException:
            return kpis.kpi_partial_sums(history_report(lines, self.journals, self.accounts, self.parties, carry=by), self.config, *by)

    @property
    def cost_report(self) -> DataFrame:
        return reports.cost_report(self.history_report, self.config.cost_filter)

    @property
    def revenue_report(self) -> DataFrame:
        return reports.revenue_report(self.history_report, self.config.revenue_filter)

    @property
    def profit_loss_report(self) -> DataFrame:
        return reports.profit_loss_report(self.cost_report, self.revenue_report)

    @property
    def party_report(self) -> DataFrame:
        return reports.party_report(self.history_report)

    @property
    def customer_report(self) -> DataFrame:
        return reports.customer_report(self.history_report)

    @property
    def supplier_report(self) -> DataFrame:
        return reports.supplier_report(self.history_report)

    @cached_property
    def account_totals(self) -> DataFrame:
        return reports.account_totals(self.lines)

    @property
    def balance_report(self) -> DataFrame:
        return reports.balance_report(self.account_totals, self.accounts)

    @property
    def kpi_report(self) -> DataFrame:
        return kpis.kpi_report(self.kpidata, self.kpi_catalog())

    def register_views(self) -> None:
        """Expose each report to ``spark.sql`` under its view name and its own name."""
        for name, view in REPORT_VIEWS.items():
            report = getattr(self, name)
            report.createOrReplaceTempView(view)
            report.createOrReplaceTempView(name)


@dataclass
class Model(Reports):
    """Tables and views built from one set of extracts under one configuration."""

    extracts: Extracts
    config: LedgerConfig
    decided_rows: Optional[DataFrame] = None

    # Dimensions -----------------------------------------------------------------
    @cached_property
    def journals(self) -> DataFrame:
        return dimensions.journals(self.extracts.journals)

    @cached_property
    def accounts(self) -> DataFrame:
        return dimensions.accounts(self.extracts.accounts)

    @cached_property
    def parties(self) -> DataFrame:
        return dimensions.parties(self.extracts.parties)

    # Lines and documents ----------------------------------------------------------
    @cached_property
    def checked_rows(self) -> DataFrame:
        return lines.checked_rows(self.extracts.ledger, self.extracts.party_lines, self.config.excluded_years)

    @cached_property
    def openers(self) -> DataFrame:
        if self.decided_rows is not None:
            return lines.openers_of_decided(self.decided_rows)
        return lines.openers(self.checked_rows)

    @property
    def document_headers(self) -> DataFrame:
        """Documents without ids: period_id, journal_id, number, dt per document."""
        return lines.document_headers(self.openers, self.lines)

    @cached_property
    def line_set(self) -> lines.LineSet:
        if self.decided_rows is not None:
            return lines.LineSet(self.decided_rows)
        return lines.match_documents(self.checked_rows, self.openers)

    def decided(self) -> DataFrame:
        """Every tested row with its document match and keep decision, for storing."""
        return self.decided_rows if self.decided_rows is not None else lines.decide(self.checked_rows)

    def with_decided(self, decided_rows: DataFrame) -> "Model":
        """The same model over already-decided rows, e.g. read back from storage."""
        return replace(self, decided_rows=decided_rows)

    @property
    def lines(self) -> DataFrame:
        """Kept lines with their document header (no ids); the input of every report."""
        return self.line_set.lines

    @property
    def quarantine(self) -> DataFrame:
        return self.line_set.quarantined

    @cached_property
    def documents(self) -> DataFrame:
        return lines.documents(self.openers, self.lines)

    @cached_property
    def numbered_lines(self) -> DataFrame:
        """Kept lines with their line id (no document id)."""
        return lines.numbered_lines(self.lines)

    @cached_property
    def history(self) -> DataFrame:
        return lines.history(self.numbered_lines, self.documents)

    def document_table(self) -> DataFrame:
        return self.documents.select("id", "period_id", "journal_id", "number", "dt", "duedt", "description")

    def history_table(self) -> DataFrame:
        return self.history.select(
            "id", "document_id", "account_id", "party_id", "comment", "debit", "credit", "tallied", "tally_number"
        )

    # KPIs ---------------------------------------------------------------------------
    @cached_property
    def kpidata(self) -> DataFrame:
        return kpis.kpidata(self.history_report, self.config)

    def kpi_catalog(self) -> DataFrame:
        return kpis.kpi_catalog(self.lines.sparkSession)

    # Checks -------------------------------------------------------------------------
    def load_counts(self) -> DataFrame:
        return load_counts(self.extracts)

    def duplicate_keys(self) -> DataFrame:
        return checks.duplicate_keys(
            {
                "journal_extract": (self.extracts.journals, "raw_key"),
                "account_extract": (self.extracts.accounts, "raw_key"),
                "party_extract": (self.extracts.parties, "raw_key"),
            }
        )

    def orphan_references(self) -> DataFrame:
        return checks.orphan_references(self.history, self.accounts, self.parties)


def build_model(extracts: Extracts, config: LedgerConfig | None = None) -> Model:
    """Lazily build the whole ledger model from the five extracts."""
    return Model(extracts, config or LedgerConfig())

