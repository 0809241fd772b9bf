-- How many quarters each ticker's statements have, and have in common.
-- uses: align_statements
WITH reported AS (
  SELECT ticker,
         count(DISTINCT period_end) FILTER (statement_kind = 'income' AND line_item = 'Net Income')
           AS income_quarters,
         count(DISTINCT period_end)
           FILTER (statement_kind = 'balance' AND line_item = 'Share Issued') AS share_quarters
  FROM quarterly_statements GROUP BY ticker
)
SELECT r.*, count(period_end) AS common_quarters, min(period_end) AS first_common,
       max(period_end) AS last_common, count(period_end) >= 4 AS enough
FROM reported r LEFT JOIN align_statements USING (ticker) GROUP BY ALL
