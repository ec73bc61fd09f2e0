SELECT kpi_id, period_id, value FROM kpidata WHERE kpi_id = 'financial.liquidity'
