"""Hand-worked results on the small made-up ledger of tests/golden.py."""

import os
from decimal import Decimal

import pytest

from ledgerlake import Extracts, LedgerConfig, build_model
from ledgerlake.operators.enrich import HISTORY_COLUMNS
from tests import golden


@pytest.fixture(scope="module")
def model(spark, scratch_dir):
    folder = golden.write_csv_extracts(os.path.join(scratch_dir, "golden"))
    extracts = Extracts.from_dir(spark, folder, fmt="csv")
    return build_model(extracts, LedgerConfig(excluded_years=golden.EXCLUDED_YEARS))


def test_documents(model):
    rows = sorted(tuple(r) for r in model.document_table().select("id", "period_id", "journal_id", "number", "dt", "description").collect())
    got = [(i, p, j, n, str(d), desc) for i, p, j, n, d, desc in rows]
    assert got == golden.DOCUMENTS


def test_balances(model):
    rows = model.balance_report.select("period_id", "account_id", "debit", "credit", "debit1", "credit1").collect()
    got = sorted((r[0], r[1], *[str(v) for v in r[2:]]) for r in rows)
    assert got == sorted(golden.BALANCES)


def test_kpis(model):
    rows = model.kpidata.collect()
    assert len(rows) == 42
    got = {}
    for r in rows:
        got.setdefault(r.kpi_id.removeprefix("financial."), {})[r.period_id] = r.value
    for name, expected in golden.KPIS.items():
        want = {p: (None if v is None else Decimal(v)) for p, v in expected.items()}
        assert got.get(name, {}) == want, name
    ids = [r.id for r in sorted(rows, key=lambda r: r.id)]
    assert ids == list(range(1, 43))


def test_report_columns(model):
    assert model.history_report.columns == HISTORY_COLUMNS
    assert model.cost_report.columns == HISTORY_COLUMNS + ["amount_cost", "amount_revenue"]
    assert model.party_report.columns == HISTORY_COLUMNS


def test_report_row_counts(model):
    counts = {
        "history": model.history_report.count(),
        "cost": model.cost_report.count(),
        "revenue": model.revenue_report.count(),
        "profit_loss": model.profit_loss_report.count(),
        "party": model.party_report.count(),
        "customer": model.customer_report.count(),
        "supplier": model.supplier_report.count(),
    }
    assert counts == {"history": 18, "cost": 3, "revenue": 4, "profit_loss": 7, "party": 5, "customer": 4, "supplier": 2}


def test_load_counts(model):
    got = {r.extract: r.rows for r in model.load_counts().collect()}
    assert got == {
        "journal_extract": 3, "account_extract": 12, "party_extract": 3,
        "ledger_extract": 14, "party_line_extract": 5,
    }


def test_spot_checks(model):
    accounts = {r.id: r.header for r in model.accounts.collect()}
    assert [a for a, h in accounts.items() if h] == sorted(["4", "6", "60", "7"], key=list(accounts).index)
    assert accounts["604"] is False
    quarters = {r.period_id: r.period_quarter for r in model.history_report.select("period_id", "period_quarter").distinct().collect()}
    assert quarters[202207] == 20222 and quarters[202310] == 20233 and quarters[202311] == 20233 and quarters[202312] == 20234
    row = model.balance_report.filter("period_id = 202307 and account_id = '700000'").first()
    assert row.balance == Decimal("1700.00") and row.credit_debit == Decimal("1500.00")
    h = model.history_report
    goods = h.filter("account_id = '604000'").first()
    assert (goods.account_class1_label, goods.account_class2_label, goods.account_class3_label) == (
        "6 - Expenses", "60 - Goods", "604 - Purchases of goods")
    rent = h.filter("account_id = '610000'").first()
    assert (rent.account_class2, rent.account_class2_name, rent.account_class2_label) == ("61", "", "")
    assert h.filter("journal_id = 'MSC'").select("journal_name").distinct().collect()[0][0] is None
    assert model.parties.filter("id = 'BOLT'").first().category == ""
    party_line = h.filter("account_id is null").first()
    assert party_line.account_class1 is None and party_line.account_class1_name == "" and party_line.account_class1_label == ""
    kpi = {(r.kpi_id, r.period_id): r for r in model.kpi_report.collect()}
    assert str(kpi[("financial.revenue.sales", 202307)].dt) == "2023-07-31"
    assert kpi[("financial.revenue.sales", 202307)].value1 == Decimal("1000")
    assert kpi[("financial.cost.overhead", 202307)].value1 == Decimal("0")


def test_selected_kpis_switch_off_turnover(model):
    config = model.config.with_kpi("revenue.sales", enabled=False)
    rows = build_model(model.extracts, config).kpidata.collect()
    names = {r.kpi_id for r in rows}
    assert "financial.revenue.sales" not in names
    margins = [r for r in rows if r.kpi_id.startswith("financial.margin")]
    assert len(margins) == 12 and all(r.value is None for r in margins)
