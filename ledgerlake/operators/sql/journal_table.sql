SELECT id, name, category FROM journal
