-- The mean of 14 closes, and 1.8 population deviations to either side.
-- uses: scaled_grid
WITH moments AS (
  SELECT ticker, date, avg(base_close) OVER w * price_scale AS mean,
         stddev_pop(base_close) OVER w * price_scale AS deviation
  FROM scaled_grid WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS 13 PRECEDING)
)
SELECT ticker, date, mean - 1.8 * deviation AS bollinger_lower, mean AS bollinger_middle,
       mean + 1.8 * deviation AS bollinger_upper
FROM moments
