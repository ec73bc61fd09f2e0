SELECT id AS account_id, name, category FROM account
WHERE NOT header AND id NOT IN (SELECT account_id FROM lines WHERE account_id IS NOT NULL)
