-- The deepest drawdown of 60 sessions, and the median of 20 ten-close returns.
-- uses: scaled_grid, returns_history
WITH windows AS (
  SELECT ticker, date,
         list(base_close) OVER (PARTITION BY ticker ORDER BY date ROWS 59 PRECEDING) AS closes,
         median(return_10) OVER (PARTITION BY ticker ORDER BY date ROWS 19 PRECEDING)
           AS median_return
  FROM scaled_grid JOIN returns_history USING (ticker, date)
)
SELECT ticker, date,
       list_max([1 - close / list_max(closes[:place]) FOR close, place IN closes]) AS max_drawdown,
       median_return
FROM windows
