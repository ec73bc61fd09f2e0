"""DataFrame operators of the ledger model: normalisation, checks, reports, KPIs."""
