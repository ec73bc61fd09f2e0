SELECT id AS document_id, period_id, dt, journal_id, number FROM documents
WHERE period_id <> year(dt) * 100 + month(dt)
