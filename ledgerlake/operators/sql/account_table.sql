SELECT id, header, level, name, category FROM account
