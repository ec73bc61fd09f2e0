, items AS (
    SELECT line_id, party_id, dt, debit > 0 AS invoice, debit + credit AS amount,
           sum(debit + credit) OVER (PARTITION BY party_id, debit > 0 ORDER BY dt, line_id ROWS UNBOUNDED PRECEDING) AS upto
    FROM hist WHERE account_id IS NULL AND party_customer AND NOT tallied AND (debit > 0 OR credit > 0)
)
SELECT i.line_id AS invoice_line_id, p.line_id AS payment_line_id, i.party_id,
       CAST(least(i.upto, p.upto) - greatest(i.upto - i.amount, p.upto - p.amount) AS DECIMAL(15,2)) AS allocated,
       CAST(i.upto - least(i.upto, p.upto) AS DECIMAL(15,2)) AS invoice_left,
       CAST(p.dt - i.dt AS INTEGER) AS days
FROM items i JOIN items p ON p.party_id = i.party_id AND i.invoice AND NOT p.invoice
     AND p.upto > i.upto - i.amount AND i.upto > p.upto - p.amount
