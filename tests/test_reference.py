"""Every report against its DuckDB reference statement, compared as a bag."""

import pytest

from ledgerlake.operators.reference_sql import reference_names, reference_sql
from ledgerlake.plans import runs
from tests.compare import compare, data_dir

# Reports whose results depend most on dirty input: validation, documents, dimensions.
DIRTY_SENSITIVE = [
    "quarantined_lines", "document_table", "ledger_import", "history_report", "account_table",
    "party_table", "journal_table", "duplicate_keys", "repeated_lines", "late_lines",
    "kpi_calculation", "balance_report", "orphan_references", "customer_statement",
]


@pytest.mark.parametrize("name", reference_names())
def test_matches_reference_small(spark, name):
    folder = data_dir("sf0.001")
    compare(getattr(runs, name)(spark, folder), reference_sql(name), folder)
