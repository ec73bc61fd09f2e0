SELECT extract, seq, reason FROM quarantine
