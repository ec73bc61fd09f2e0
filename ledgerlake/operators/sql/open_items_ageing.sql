SELECT party_id,
       CASE WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90'
            WHEN age <= 180 THEN '91-180' ELSE 'over_180' END AS bucket,
       party_customer, party_supplier,
       CAST(count(*) AS BIGINT) AS open_lines, CAST(sum(debit - credit) AS DECIMAL(26,2)) AS open_balance
FROM (SELECT *, date_diff('day', dt, DATE '2024-12-31') AS age FROM hist
      WHERE account_id IS NULL AND party_id IS NOT NULL AND NOT tallied AND dt <= DATE '2024-12-31')
GROUP BY ALL
