SELECT l.id AS line_id, l.party_id, d.dt, d.number, l.debit, l.credit,
       CAST(sum(l.debit - l.credit) OVER (PARTITION BY l.party_id ORDER BY d.dt, l.id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(26,2)) AS running_balance
FROM lines l JOIN documents d ON d.id = l.document_id JOIN party p ON p.id = l.party_id
WHERE l.account_id IS NULL AND p.customer
