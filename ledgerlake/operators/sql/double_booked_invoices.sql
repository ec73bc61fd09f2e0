, invoices AS (
    SELECT DISTINCT party_id, credit, document_id, number, dt FROM hist
    WHERE account_id IS NULL AND party_supplier AND credit > 0 AND journal_category = 'PUR'
)
SELECT a.document_id AS first_document_id, b.document_id AS second_document_id, a.party_id,
       CAST(a.credit AS DECIMAL(15,2)) AS amount, a.number AS first_number, b.number AS second_number, CAST(b.dt - a.dt AS INTEGER) AS days
FROM invoices a JOIN invoices b ON b.party_id = a.party_id AND b.credit = a.credit
     AND (b.dt > a.dt OR (b.dt = a.dt AND b.document_id > a.document_id)) AND b.dt - a.dt <= 30
