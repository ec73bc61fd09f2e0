SELECT id, name, customer, supplier, category FROM party
