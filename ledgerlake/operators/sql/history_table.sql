SELECT id, document_id, account_id, party_id, CAST(NULL AS VARCHAR) AS comment, debit, credit, tallied, tally_number
FROM lines
