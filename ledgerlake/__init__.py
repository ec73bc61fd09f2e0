"""ledgerlake: bookkeeping extracts to a validated ledger model, reports and KPIs on Spark.

The package turns five bookkeeping extracts (journals, accounts, parties and
two files of posting lines) into a vendor-independent ledger model, then
derives line reports, cost, revenue and profit-and-loss views, monthly
account balances with prior-year comparison and 14 monthly financial KPIs.
Everything is expressed with DataFrame operations and built-in functions,
with exact decimal arithmetic.
"""

from ledgerlake.config import KpiSetting, LedgerConfig
from ledgerlake.plans.model import Model, build_model
from ledgerlake.sources.extracts import Extracts

__all__ = ["Extracts", "KpiSetting", "LedgerConfig", "Model", "build_model"]
