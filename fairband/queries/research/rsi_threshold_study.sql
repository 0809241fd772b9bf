-- The returns that followed each RSI rule.
-- uses: published_rsi
WITH cases AS (
  SELECT side, threshold, unnest([1, 9]) AS horizon
  FROM (VALUES ('buy', 10), ('buy', 20), ('buy', 30), ('sell', 70), ('sell', 80), ('sell', 90))
    r(side, threshold)
), outcomes AS (
  SELECT ticker, rsi, unnest([1, 9]) AS horizon, unnest([after_1, after_9]) AS outcome
  FROM published_rsi
)
SELECT side, threshold, c.horizon, count(outcome) AS signals, count(DISTINCT ticker) AS tickers,
       avg(outcome) AS mean_return, avg(CAST(outcome > 1e-9 AS DOUBLE)) AS up_share
FROM cases c
LEFT JOIN outcomes o ON o.horizon = c.horizon AND outcome IS NOT NULL
  AND CASE WHEN side = 'buy' THEN rsi < threshold ELSE rsi > threshold END
GROUP BY ALL
