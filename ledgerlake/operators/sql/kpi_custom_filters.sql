, own_sums AS (
    SELECT period_id,
        sum(debit - credit) FILTER (WHERE account_id LIKE '6%' AND account_id NOT LIKE '65%') AS k1,
        sum(debit - credit) FILTER (WHERE account_id LIKE '60%') AS k2,
        sum(debit - credit) FILTER (WHERE account_id LIKE '61%' OR account_id LIKE '64%') AS k3,
        sum(debit - credit) FILTER (WHERE account_id LIKE '62%') AS k4,
        sum(credit - debit) FILTER (WHERE account_id LIKE '70%' OR account_id LIKE '71%' OR account_id LIKE '60%') AS k5,
        sum(credit - debit) FILTER (WHERE account_id LIKE '7%' OR (account_id LIKE '6%' AND account_id NOT LIKE '65%')) AS k6,
        sum(credit - debit) FILTER (WHERE account_id LIKE '7%' OR account_id LIKE '60%' OR account_id LIKE '61%' OR account_id LIKE '64%') AS k7,
        sum(credit - debit) FILTER (WHERE account_id LIKE '7%') AS k8,
        sum(credit - debit) FILTER (WHERE account_id LIKE '70%' OR account_id LIKE '71%') AS k9,
        sum(credit - debit) FILTER (WHERE account_id LIKE '72%' OR account_id LIKE '74%') AS k10,
        sum(credit - debit) FILTER (WHERE account_id LIKE '40%' OR account_id LIKE '41%') AS assets,
        sum(debit - credit) FILTER (WHERE account_id LIKE '44%' OR account_id LIKE '45%') AS liabilities
    FROM hist GROUP BY period_id
),
amounts AS (
    UNPIVOT (SELECT period_id, k1, k2, k3, k4, k5, k6, k7, k8, k9, k10 FROM own_sums)
    ON k1, k2, k3, k4, k5, k6, k7, k8, k9, k10 INTO NAME which VALUE amount
),
pairs AS (
    SELECT 11 AS k, period_id, CAST(assets * 100 AS HUGEINT) AS n, CAST(liabilities * 100 AS HUGEINT) AS d, 1 AS factor FROM own_sums
    UNION ALL SELECT 13, period_id, CAST(k5 * 100 AS HUGEINT), CAST(k9 * 100 AS HUGEINT), 100 FROM own_sums
    UNION ALL SELECT 14, period_id, CAST(k6 * 100 AS HUGEINT), CAST(k9 * 100 AS HUGEINT), 100 FROM own_sums
),
own_values AS (
    SELECT CAST(substr(which, 2) AS INTEGER) AS k, period_id, CAST(amount AS DECIMAL(22,4)) AS value FROM amounts
    UNION ALL SELECT 12, period_id, CAST(1 AS DECIMAL(22,4)) FROM own_sums
    UNION ALL SELECT k, period_id, CASE WHEN d <> 0 THEN
        CAST(sign(n) * sign(d) * ((2 * abs(n) * 10000 * factor + abs(d)) // (2 * abs(d))) AS DECIMAL(30,0)) * CAST(0.0001 AS DECIMAL(5,4)) END
    FROM pairs
)
SELECT CAST(row_number() OVER (ORDER BY k, period_id) AS BIGINT) AS id,
       'financial.' || ['cost.total', 'cost.sales', 'cost.overhead', 'cost.staff', 'profit.gross', 'profit.net', 'profit.addedvalue',
                        'revenue.total', 'revenue.sales', 'revenue.other', 'solvency', 'liquidity', 'margin.gross', 'margin.net'][k] AS kpi_id,
       CAST(period_id AS INTEGER) AS period_id, CAST(value AS DECIMAL(22,4)) AS value
FROM own_values
