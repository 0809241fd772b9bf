-- Each ticker's regression of the following ten-close return on its score.
-- uses: mean_reversion, returns_history
WITH points AS (
  SELECT ticker, score AS x, lead(return_10, 9) OVER (PARTITION BY ticker ORDER BY date) AS y
  FROM mean_reversion JOIN returns_history USING (ticker, date)
)
SELECT ticker, count(*) AS samples,
       CASE WHEN stddev_samp(x) >= 1e-9 THEN regr_slope(y, x) END AS slope,
       avg(y) - slope * avg(x) AS intercept,
       CASE WHEN least(stddev_samp(x), stddev_samp(y)) >= 1e-9 THEN corr(x, y) ** 2 END AS r_squared
FROM points WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY ticker HAVING count(*) >= 30
