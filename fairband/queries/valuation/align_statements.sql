-- Net income beside shares issued, for the quarters that report both.
WITH current AS (
  SELECT ticker, statement_kind, period_end, line_item,
         CASE WHEN isfinite(amount) THEN amount END AS amount
  FROM quarterly_statements
  QUALIFY row_number() OVER (PARTITION BY ticker, statement_kind, period_end, line_item
                             ORDER BY ingest_seq DESC) = 1
)
SELECT ticker, period_end, i.amount AS net_income, b.amount AS shares
FROM current i JOIN current b USING (ticker, period_end)
WHERE i.statement_kind = 'income' AND i.line_item = 'Net Income'
  AND b.statement_kind = 'balance' AND b.line_item = 'Share Issued'
