"""Run configuration: excluded years, view filters and KPI switches.

Filters are line predicates, given either as a Spark SQL string over the
columns of the enriched history report (``"account_id like '6%'"``) or as a
Column. They are trusted configuration and are evaluated by Spark, so a
predicate that yields NULL for a line simply does not match it.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from typing import Optional, Union

from pyspark.sql import Column

from ledgerlake.functions.ledger import prefix_predicate

Predicate = Union[Column, str]


@dataclass(frozen=True)
class KpiDefinition:
    """One KPI of the catalogue.

    ``source`` names the view it sums over: ``history`` (all lines), ``cost``,
    ``revenue`` or ``profit_loss`` (cost and revenue stacked). ``measure`` is
    ``credit_debit`` or ``debit_credit``. ``kind`` is ``amount``, ``solvency``,
    ``liquidity`` or ``margin``.
    """

    name: str
    unit: str
    title: str
    kind: str = "amount"
    source: str = "history"
    measure: str = "credit_debit"
    needs_filter: bool = False
    numerator: Optional[str] = None

    @property
    def kpi_id(self) -> str:
        return f"financial.{self.name}"


# The fourteen monthly KPIs in their fixed calculation order, with their units.
KPI_CATALOGUE: tuple[KpiDefinition, ...] = (
    KpiDefinition("cost.total", "amount", "Total costs", source="cost", measure="debit_credit", needs_filter=True),
    KpiDefinition("cost.sales", "amount", "Cost of goods sold", source="cost", measure="debit_credit", needs_filter=True),
    KpiDefinition("cost.overhead", "amount", "Overhead costs", source="cost", measure="debit_credit", needs_filter=True),
    KpiDefinition("cost.staff", "amount", "Staff costs", source="cost", measure="debit_credit", needs_filter=True),
    KpiDefinition("profit.gross", "amount", "Gross profit", source="history", needs_filter=True),
    KpiDefinition("profit.net", "amount", "Net profit", source="profit_loss"),
    KpiDefinition("profit.addedvalue", "amount", "Added value", source="history", needs_filter=True),
    KpiDefinition("revenue.total", "amount", "Total revenue", source="revenue"),
    KpiDefinition("revenue.sales", "amount", "Turnover", source="revenue", needs_filter=True),
    KpiDefinition("revenue.other", "amount", "Other operating income", source="revenue", needs_filter=True),
    KpiDefinition("solvency", "ratio", "Solvency", kind="solvency"),
    KpiDefinition("liquidity", "ratio", "Liquidity", kind="liquidity"),
    KpiDefinition("margin.gross", "percentage", "Gross margin", kind="margin", numerator="profit.gross"),
    KpiDefinition("margin.net", "percentage", "Net margin", kind="margin", numerator="profit.net"),
)

# Margins divide by turnover.
MARGIN_DENOMINATOR = "revenue.sales"

KPI_BY_NAME = {k.name: k for k in KPI_CATALOGUE}


@dataclass(frozen=True)
class KpiSetting:
    """Switch and filter(s) of one KPI.

    ``filter`` is the line predicate of filtered amount KPIs. Solvency takes
    ``assets`` and ``liabilities`` instead.
    """

    enabled: bool = True
    filter: Optional[Predicate] = None
    assets: Optional[Predicate] = None
    liabilities: Optional[Predicate] = None


def _prefixes(*p: str) -> str:
    return prefix_predicate(*p)


# Default account ranges of a Belgian-style chart: 6 costs, 7 income,
# 60 goods, 61 services, 62 staff, 70 sales, 74 other income,
# 40 receivables (assets), 44 payables (liabilities).
DEFAULT_KPI_SETTINGS: dict[str, KpiSetting] = {
    "cost.total": KpiSetting(filter=_prefixes("6")),
    "cost.sales": KpiSetting(filter=_prefixes("60")),
    "cost.overhead": KpiSetting(filter=_prefixes("61")),
    "cost.staff": KpiSetting(filter=_prefixes("62")),
    "profit.gross": KpiSetting(filter=_prefixes("70", "60")),
    "profit.net": KpiSetting(),
    "profit.addedvalue": KpiSetting(filter=_prefixes("7", "60", "61")),
    "revenue.total": KpiSetting(),
    "revenue.sales": KpiSetting(filter=_prefixes("70")),
    "revenue.other": KpiSetting(filter=_prefixes("74")),
    "solvency": KpiSetting(assets=_prefixes("40"), liabilities=_prefixes("44")),
    "liquidity": KpiSetting(),
    "margin.gross": KpiSetting(),
    "margin.net": KpiSetting(),
}


@dataclass(frozen=True)
class LedgerConfig:
    """Everything a run of the model depends on besides its input data."""

    excluded_years: tuple[int, ...] = ()
    cost_filter: Predicate = _prefixes("6")
    revenue_filter: Predicate = _prefixes("7")
    kpis: dict = field(default_factory=lambda: dict(DEFAULT_KPI_SETTINGS))

    def __post_init__(self) -> None:
        for year in self.excluded_years:
            if not isinstance(year, int) or isinstance(year, bool):
                raise TypeError(f"excluded years must be integers, got {year!r}")
        for name, setting in self.kpis.items():
            if name not in KPI_BY_NAME:
                raise ValueError(f"unknown KPI {name!r}")
            if not isinstance(setting, KpiSetting):
                raise TypeError(f"KPI {name!r} needs a KpiSetting, got {setting!r}")
            definition = KPI_BY_NAME[name]
            if not setting.enabled:
                continue
            if definition.needs_filter and setting.filter is None:
                raise ValueError(f"KPI {name!r} is enabled but has no filter")
            if definition.kind == "solvency" and (setting.assets is None or setting.liabilities is None):
                raise ValueError("KPI 'solvency' needs both an assets and a liabilities filter")

    def enabled(self, name: str) -> bool:
        """A KPI runs only when it is configured and switched on."""
        setting = self.kpis.get(name)
        return setting is not None and setting.enabled

    def with_kpi(self, name: str, **changes) -> "LedgerConfig":
        """A copy with one KPI's setting changed, e.g. ``enabled=False``."""
        kpis = dict(self.kpis)
        kpis[name] = replace(kpis.get(name, KpiSetting()), **changes)
        return replace(self, kpis=kpis)
