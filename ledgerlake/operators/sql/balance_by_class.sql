SELECT period_id, CAST(class_level AS INTEGER) AS class_level, class_code, max(class_name) AS class_name,
       CAST(sum(debit) AS DECIMAL(26,2)) AS debit, CAST(sum(credit) AS DECIMAL(26,2)) AS credit,
       CAST(sum(debit_credit) AS DECIMAL(26,2)) AS debit_credit, CAST(sum(balance) AS DECIMAL(26,2)) AS balance
FROM (
    SELECT b.period_id, lv.class_level,
           left(b.account_id, lv.class_level) AS class_code, coalesce(c.name, '') AS class_name,
           b.debit, b.credit, b.debit_credit, b.balance
    FROM totals b
    CROSS JOIN (VALUES (1), (2), (3)) AS lv(class_level)
    LEFT JOIN account c ON c.id = left(b.account_id, lv.class_level)
)
GROUP BY period_id, class_level, class_code
