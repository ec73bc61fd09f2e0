, sales AS (
    SELECT document_id, any_value(period_year) AS period_year,
           count(DISTINCT party_id) FILTER (WHERE party_customer) AS customers, min(party_id) FILTER (WHERE party_customer) AS party_id,
           sum(CASE WHEN account_id LIKE '70%' THEN credit - debit ELSE 0 END) AS turnover,
           sum(CASE WHEN account_id LIKE '451%' THEN credit - debit ELSE 0 END) AS vat
    FROM hist WHERE journal_category = 'SAL' GROUP BY document_id
)
SELECT s.period_year, s.party_id, p.name AS party_name,
       CAST(sum(s.turnover) AS DECIMAL(26,2)) AS turnover, CAST(sum(s.vat) AS DECIMAL(26,2)) AS vat
FROM sales s JOIN party p ON p.id = s.party_id
WHERE s.customers = 1 AND p.category = 'B2B'
GROUP BY s.period_year, s.party_id, p.name
HAVING sum(s.turnover) > 250
