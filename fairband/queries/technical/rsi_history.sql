-- The unsmoothed relative strength index of 14 closes.
-- uses: scaled_grid
WITH changes AS (
  SELECT *, base_close - lag(base_close) OVER (PARTITION BY ticker ORDER BY date) AS change
  FROM scaled_grid
), moves AS (
  SELECT ticker, date,
         coalesce(sum(change) FILTER (change > 0) OVER w, 0) * price_scale AS up,
         coalesce(sum(-change) FILTER (change < 0) OVER w, 0) * price_scale AS down
  FROM changes WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS 12 PRECEDING)
)
SELECT ticker, date, CASE WHEN up + down >= 1e-9 THEN 100 * up / (up + down) END AS rsi FROM moves
