"""A small made-up ledger with hand-worked results, written as CSV extracts.

The rows are invented for the tests. They exercise: first line wins for a
document header, an unpadded date, month 13 and month 0, '9' versus '009'
as two documents, party-only documents sharing a key, an excluded year, an
unknown journal, half-away-from-zero rounding of amounts and a missing
account class.
"""

import os

JOURNALS = """DBID,HEADING1,DBTYPE
SAL,Sales,SAL
PUR,Purchases,PUR
BNK,Bank,CAS
"""

ACCOUNTS = """AID,AISTITLE,LONGHEADING1,ABALANCE
4,1,Receivables and payables,
6,True,Expenses,
60,true,Goods,
604,TRUE,Purchases of goods,
7,1,Income,
400000,0,Customers,ASSET
440000,0,Suppliers,LIABILITY
604000,false,Merchandise,EXPENSE
610000,0,Rent,EXPENSE
620000,0,Salaries,EXPENSE
700000,0,"Sales, domestic",INCOME
740000,0,Other income,INCOME
"""

PARTIES = """CID,CNAME1,CCUSTYPE,CSUPTYPE,CCUSCAT
ACME,Acme,C,U,B2B
BOLT,Bolt,U,S,
DUAL,Dual,C,S,B2B
"""

LEDGER = """seq,exported_at,HYEAR,HMONTH,HDBK,HDOCNO,HDOCDATE,HREM,HID,HCUSSUP,HAMOUNT,HSTATUS,HMATCHNO
1,2024-01-01 00:00:00,2021,7,SAL,1,2021-07-01,excluded,700000,,-999.00,,
2,2024-01-01 00:00:00,2022,7,SAL,1,2022-07-10,first,400000,ACME,1000.00,T,5
3,2024-01-01 00:00:00,2022,8,SAL,1,2022-08-11,ignored,700000,ACME,-1000.00,,
4,2024-01-01 00:00:00,2022,7,PUR,1,2022-07-12,goods,604000,BOLT,400.00,,
5,2024-01-01 00:00:00,2022,7,PUR,1,2022-07-12,goods,440000,BOLT,-400.00,,
6,2024-01-01 00:00:00,2023,7,SAL,1,2023-7-5,sale,400000,DUAL,1550.00,,
7,2024-01-01 00:00:00,2023,7,SAL,1,2023-7-5,sale,700000,DUAL,-1600.00,,
8,2024-01-01 00:00:00,2023,7,SAL,1,2023-7-5,sale,700000,DUAL,100.00,,
9,2024-01-01 00:00:00,2023,7,SAL,1,2023-7-5,sale,740000,DUAL,-50.00,,
10,2024-01-01 00:00:00,2023,7,PUR,1,2023-07-20,rent,610000,BOLT,200.005,,
11,2024-01-01 00:00:00,2023,7,PUR,1,2023-07-20,rent,440000,BOLT,-200.005,,
12,2024-01-01 00:00:00,2023,13,MSC,9,2024-01-15,closing,620000,,300.00,,
13,2024-01-01 00:00:00,2023,13,MSC,9,2024-01-15,closing,440000,,-300.00,,
14,2024-01-01 00:00:00,2023,0,MSC,009,2023-01-01,opening,400000,,0,,
"""

PARTY_LINES = """seq,exported_at,HYEAR,HMONTH,HDBK,HDOCNO,HDOCDATE,HREMINT,HID,HAMOUNT,HSTATUS,HMATCHNO
1,2024-01-01 00:00:00,2022,9,SAL,1,2022-09-01,ignored,ACME,1000.00,T,5
2,2024-01-01 00:00:00,2022,7,PUR,1,2022-07-12,ignored,BOLT,-400.00,,
3,2024-01-01 00:00:00,2023,7,SAL,1,2023-07-05,ignored,DUAL,1550.00,,
4,2024-01-01 00:00:00,2023,10,BNK,4,2023-10-02,pay a,ACME,-600.00,T,5
5,2024-01-01 00:00:00,2023,11,BNK,4,2023-11-02,pay b,ACME,-400.00,T,5
"""

EXCLUDED_YEARS = (2021,)

# Expected documents: (id, period_id, journal_id, number, dt, description).
DOCUMENTS = [
    (1, 202207, "SAL", 1, "2022-07-10", "first"),
    (2, 202207, "PUR", 1, "2022-07-12", "goods"),
    (3, 202307, "SAL", 1, "2023-07-05", "sale"),
    (4, 202307, "PUR", 1, "2023-07-20", "rent"),
    (5, 202312, "MSC", 9, "2024-01-15", "closing"),
    (6, 202301, "MSC", 9, "2023-01-01", "opening"),
    (7, 202310, "BNK", 4, "2023-10-02", "pay a"),
    (8, 202311, "BNK", 4, "2023-11-02", "pay b"),
]

# Expected balance rows: (period_id, account_id, debit, credit, debit1, credit1).
BALANCES = [
    (202207, "400000", "1000.00", "0.00", "0.00", "0.00"),
    (202207, "440000", "0.00", "400.00", "0.00", "0.00"),
    (202207, "604000", "400.00", "0.00", "0.00", "0.00"),
    (202207, "700000", "0.00", "1000.00", "0.00", "0.00"),
    (202301, "400000", "0.00", "0.00", "0.00", "0.00"),
    (202307, "400000", "1550.00", "0.00", "1000.00", "0.00"),
    (202307, "440000", "0.00", "200.01", "0.00", "400.00"),
    (202307, "610000", "200.01", "0.00", "0.00", "0.00"),
    (202307, "700000", "100.00", "1600.00", "0.00", "1000.00"),
    (202307, "740000", "0.00", "50.00", "0.00", "0.00"),
    (202312, "440000", "0.00", "300.00", "0.00", "0.00"),
    (202312, "620000", "300.00", "0.00", "0.00", "0.00"),
]

# Expected KPI values per month; None is a row with a NULL value, a missing month no row.
PERIODS = (202207, 202301, 202307, 202310, 202311, 202312)
KPIS = {
    "cost.total": {202207: "400", 202307: "200.01", 202312: "300"},
    "cost.sales": {202207: "400"},
    "cost.overhead": {202307: "200.01"},
    "cost.staff": {202312: "300"},
    "profit.gross": {202207: "600", 202307: "1500"},
    "profit.net": {202207: "600", 202307: "1349.99", 202312: "-300"},
    "profit.addedvalue": {202207: "600", 202307: "1349.99"},
    "revenue.total": {202207: "1000", 202307: "1550"},
    "revenue.sales": {202207: "1000", 202307: "1500"},
    "revenue.other": {202307: "50"},
    "solvency": {202207: "2.5", 202301: None, 202307: "7.7496", 202310: None, 202311: None, 202312: None},
    "liquidity": {p: "1" for p in PERIODS},
    "margin.gross": {202207: "60", 202301: None, 202307: "100", 202310: None, 202311: None, 202312: None},
    "margin.net": {202207: "60", 202301: None, 202307: "89.9993", 202310: None, 202311: None, 202312: None},
}


def write_csv_extracts(folder: str) -> str:
    os.makedirs(folder, exist_ok=True)
    for name, text in (
        ("journal_extract", JOURNALS),
        ("account_extract", ACCOUNTS),
        ("party_extract", PARTIES),
        ("ledger_extract", LEDGER),
        ("party_line_extract", PARTY_LINES),
    ):
        with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8") as handle:
            handle.write(text)
    return folder
