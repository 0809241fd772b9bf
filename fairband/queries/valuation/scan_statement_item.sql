-- The newest net income per ticker and quarter.
SELECT ticker, period_end, CASE WHEN isfinite(amount) THEN amount END AS net_income
FROM quarterly_statements WHERE statement_kind = 'income' AND line_item = 'Net Income'
QUALIFY row_number() OVER (PARTITION BY ticker, period_end ORDER BY ingest_seq DESC) = 1
