SELECT d.id AS document_id, d.period_id, d.journal_id, d.number,
       CAST(s.d AS DECIMAL(26,2)) AS debit, CAST(s.c AS DECIMAL(26,2)) AS credit,
       CAST(s.d - s.c AS DECIMAL(26,2)) AS difference
FROM (SELECT document_id, sum(debit) AS d, sum(credit) AS c FROM lines WHERE account_id IS NOT NULL
      GROUP BY document_id HAVING sum(debit) <> sum(credit)) s
JOIN documents d ON d.id = s.document_id
