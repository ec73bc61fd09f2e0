SELECT CAST(d.period_id // 100 AS INTEGER) AS period_year, CAST(d.period_id % 100 AS INTEGER) AS period_month,
       CAST((d.period_id // 100) * 10 + (d.period_id % 100) // 4 + 1 AS INTEGER) AS period_quarter, d.period_id,
       CAST(last_day(make_date(CAST(d.period_id // 100 AS INTEGER), CAST(d.period_id % 100 AS INTEGER), 1)) AS DATE) AS dt,
       d.kpi_id, c.kpi_name, c.kpi_unit, d.value, CAST(coalesce(p.value, 0) AS DECIMAL(22,4)) AS value1
FROM kpidata d
JOIN (VALUES ('financial.cost.total', 'Total costs', 'amount'), ('financial.cost.sales', 'Cost of goods sold', 'amount'),
             ('financial.cost.overhead', 'Overhead costs', 'amount'), ('financial.cost.staff', 'Staff costs', 'amount'),
             ('financial.profit.gross', 'Gross profit', 'amount'), ('financial.profit.net', 'Net profit', 'amount'),
             ('financial.profit.addedvalue', 'Added value', 'amount'), ('financial.revenue.total', 'Total revenue', 'amount'),
             ('financial.revenue.sales', 'Turnover', 'amount'), ('financial.revenue.other', 'Other operating income', 'amount'),
             ('financial.solvency', 'Solvency', 'ratio'), ('financial.liquidity', 'Liquidity', 'ratio'),
             ('financial.margin.gross', 'Gross margin', 'percentage'), ('financial.margin.net', 'Net margin', 'percentage'))
     AS c(kpi_id, kpi_name, kpi_unit) ON c.kpi_id = d.kpi_id
LEFT JOIN kpidata p ON p.kpi_id = d.kpi_id AND p.period_id = d.period_id - 100
