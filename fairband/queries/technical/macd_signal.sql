-- The signal line from truncated exponential means.
-- uses: scaled_grid
WITH closes AS (
  SELECT ticker, date, price_scale, list_reverse(list(base_close) OVER w) AS by_age
  FROM scaled_grid WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS 25 PRECEDING)
), lines AS (
  SELECT ticker, date, price_scale,
         CASE WHEN list_count(by_age) = 26 THEN
           list_sum([by_age[age + 1] * (11 / 13) ** age FOR age IN range(12)])
             / list_sum([(11 / 13) ** age FOR age IN range(12)])
           - list_sum([by_age[age + 1] * (25 / 27) ** age FOR age IN range(26)])
             / list_sum([(25 / 27) ** age FOR age IN range(26)]) END AS line
  FROM closes
), recent_lines AS (
  SELECT ticker, date, price_scale, list_reverse(list(line) OVER w) AS by_age
  FROM lines WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS 8 PRECEDING)
)
SELECT ticker, date,
       CASE WHEN list_count(by_age) = 9 THEN
         price_scale * list_sum([by_age[age + 1] * 0.8 ** age FOR age IN range(9)])
           / list_sum([0.8 ** age FOR age IN range(9)]) END AS macd
FROM recent_lines
