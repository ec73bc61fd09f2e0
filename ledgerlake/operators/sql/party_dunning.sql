, customer AS (SELECT * FROM hist WHERE account_id IS NULL AND party_customer),
paid AS (
    SELECT party_id, dt, sum(credit) AS credit FROM customer
    WHERE credit > 0 AND journal_category = 'FIN' AND dt <= DATE '2024-12-31' GROUP BY party_id, dt
)
SELECT c.line_id, c.party_id, c.party_name, c.number, c.dt, CAST(c.debit AS DECIMAL(15,2)) AS amount,
       CAST(DATE '2024-12-31' - c.dt AS INTEGER) AS days_past,
       p.dt AS last_payment_dt, CAST(p.credit AS DECIMAL(26,2)) AS last_payment
FROM customer c
LEFT JOIN paid p ON p.party_id = c.party_id AND p.dt = (SELECT max(dt) FROM paid x WHERE x.party_id = c.party_id)
WHERE NOT c.tallied AND c.debit > 0 AND c.dt < DATE '2024-12-31'
