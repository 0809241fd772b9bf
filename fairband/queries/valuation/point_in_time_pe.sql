-- Every close over the latest trailing earnings, from the newest amounts fetched before its day.
-- uses: usable_bars
WITH reports AS (
  SELECT ticker, period_end, line_item, ingest_seq,
         CASE WHEN isfinite(amount) THEN amount END AS amount,
         CAST(make_timestamp(epoch_us(fetched_at)) AS DATE) AS arrived
  FROM quarterly_statements
  WHERE (statement_kind, line_item) IN (('income', 'Net Income'), ('balance', 'Share Issued'))
), known AS (
  SELECT date, close, reports.*
  FROM usable_bars JOIN reports USING (ticker)
  WHERE arrived < date
  QUALIFY row_number() OVER (PARTITION BY ticker, date, period_end, line_item
                             ORDER BY reports.ingest_seq DESC) = 1
), years AS (
  SELECT ticker, date, close, period_end,
         max(greatest(i.arrived, b.arrived)) OVER w + 1 AS known_from,
         sum(i.amount / nullif(b.amount, 0)) OVER w AS ttm_eps
  FROM known i JOIN known b USING (ticker, date, close, period_end)
  WHERE i.line_item = 'Net Income' AND b.line_item = 'Share Issued'
  WINDOW w AS (PARTITION BY ticker, date ORDER BY period_end ROWS 3 PRECEDING)
  QUALIFY count(i.amount / nullif(b.amount, 0)) OVER w = 4
)
SELECT *, close / ttm_eps AS pe
FROM years
QUALIFY period_end = max(period_end) OVER (PARTITION BY ticker, date) AND ttm_eps > 0
