, lines_by_report AS (
    SELECT 'history_report' AS report, period_id, debit, credit FROM hist
    UNION ALL SELECT 'cost_report', period_id, debit, credit FROM cost
    UNION ALL SELECT 'revenue_report', period_id, debit, credit FROM revenue
    UNION ALL SELECT 'profit_loss_report', period_id, debit, credit FROM pl
    UNION ALL SELECT 'party_report', period_id, debit, credit FROM hist WHERE account_id IS NULL AND party_id IS NOT NULL
    UNION ALL SELECT 'customer_report', period_id, debit, credit FROM hist WHERE account_id IS NULL AND party_customer
    UNION ALL SELECT 'supplier_report', period_id, debit, credit FROM hist WHERE account_id IS NULL AND party_supplier
    UNION ALL SELECT 'balance_report', period_id, debit, credit FROM totals
)
SELECT report, CAST(period_id AS INTEGER) AS period_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(sum(debit) AS DECIMAL(36,2)) AS debit, CAST(sum(credit) AS DECIMAL(36,2)) AS credit, CAST(NULL AS DECIMAL(32,4)) AS value
FROM lines_by_report GROUP BY report, period_id
UNION ALL
SELECT 'kpi_report', period_id, count(*), NULL, NULL, CAST(sum(value) AS DECIMAL(32,4)) FROM kpidata GROUP BY period_id
