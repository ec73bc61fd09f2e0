"""The group's movements against those of its companies."""

from collections import defaultdict

from ledgerlake.operators.payables import double_booked_invoices
from ledgerlake.plans import runs
from tests.compare import data_dir


def test_group_adds_its_companies(spark):
    folder = data_dir("sf0.001")
    rows = runs.group_consolidation(spark, folder).collect()
    want = defaultdict(lambda: [0, 0])
    for place, report in enumerate((runs.history_report(spark, folder), runs.ledger_import_csv(spark, folder))):
        for r in report.where("account_id is not null").select("period_id", "account_class2", "debit_credit").collect():
            want[r.period_id, r.account_class2][place] += r.debit_credit
    assert {(r.period_id, r.account_class2): [r.main_net, r.second_net] for r in rows} == want
    assert all(r.group_net == r.main_net + r.second_net for r in rows) and len(rows) == len(want)
    names = {r.id: r.name for r in runs.account_table(spark, folder).collect()}
    assert all(r.class_name == names[r.account_class2] for r in rows if names.get(r.account_class2))


def test_invoices_on_both_sides_of_a_stretch(spark):
    """Documents 0 to 99 book the same amount every third day."""
    days = spark.range(100).selectExpr(
        "'F1' as party_id", "cast(5 as decimal(15,2)) as credit", "'PUR' as journal_category", "id as document_id",
        "cast(id as int) as number", "date_add(date'2024-01-01', cast(3 * id as int)) as dt",
    )
    got = {(r.first_document_id, r.second_document_id, r.days) for r in double_booked_invoices(days.union(days)).collect()}
    assert got == {(a, b, 3 * (b - a)) for a in range(100) for b in range(a + 1, min(a + 11, 100))}
