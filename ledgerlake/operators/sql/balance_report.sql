SELECT CAST(t.period_id // 100 AS INTEGER) AS period_year, CAST(t.period_id % 100 AS INTEGER) AS period_month,
       CAST((t.period_id // 100) * 10 + (t.period_id % 100) // 4 + 1 AS INTEGER) AS period_quarter, t.period_id,
       t.account_id, ac.name AS account_name, t.account_id || ' - ' || ac.name AS account_label, ac.category AS account_category,
       left(t.account_id, 1) AS account_class1, coalesce(c1.name, '') AS account_class1_name,
       CASE WHEN c1.id IS NULL THEN '' ELSE c1.id || ' - ' || c1.name END AS account_class1_label,
       left(t.account_id, 2) AS account_class2, coalesce(c2.name, '') AS account_class2_name,
       CASE WHEN c2.id IS NULL THEN '' ELSE c2.id || ' - ' || c2.name END AS account_class2_label,
       left(t.account_id, 3) AS account_class3, coalesce(c3.name, '') AS account_class3_name,
       CASE WHEN c3.id IS NULL THEN '' ELSE c3.id || ' - ' || c3.name END AS account_class3_label,
       t.debit, t.credit, t.debit_credit, t.credit_debit, t.balance,
       CAST(coalesce(p.debit, 0) AS DECIMAL(26,2)) AS debit1, CAST(coalesce(p.credit, 0) AS DECIMAL(26,2)) AS credit1,
       CAST(coalesce(p.debit_credit, 0) AS DECIMAL(26,2)) AS debit_credit1,
       CAST(coalesce(p.credit_debit, 0) AS DECIMAL(26,2)) AS credit_debit1,
       CAST(coalesce(p.balance, 0) AS DECIMAL(26,2)) AS balance1
FROM totals t
LEFT JOIN totals p ON p.account_id = t.account_id AND p.period_id = t.period_id - 100
LEFT JOIN account ac ON ac.id = t.account_id
LEFT JOIN account c1 ON c1.id = left(t.account_id, 1)
LEFT JOIN account c2 ON c2.id = left(t.account_id, 2)
LEFT JOIN account c3 ON c3.id = left(t.account_id, 3)
