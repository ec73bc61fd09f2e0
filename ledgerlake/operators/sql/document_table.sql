SELECT id, period_id, journal_id, number, dt, duedt, description FROM documents
