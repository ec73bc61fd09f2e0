SELECT period_year, period_month, period_quarter, period_id, journal_id, number, journal_category, journal_name, dt, description,
       account_id, account_name, account_label, account_category,
       account_class1, account_class1_name, account_class1_label, account_class2, account_class2_name, account_class2_label,
       account_class3, account_class3_name, account_class3_label,
       party_id, party_name, party_label, party_category, party_customer, party_supplier,
       debit, credit, credit_debit, debit_credit, balance, tallied, tally_number, amount_cost, amount_revenue
FROM cost
