-- Spearman's correlation of each factor with the next return, per session.
-- uses: rsi_history, macd_signal, mean_reversion, returns_history
WITH wide AS (
  SELECT date, rsi, macd, score AS mean_reversion,
         lead(daily_return) OVER (PARTITION BY ticker ORDER BY date) AS outcome
  FROM returns_history JOIN rsi_history USING (ticker, date)
  JOIN macd_signal USING (ticker, date) JOIN mean_reversion USING (ticker, date)
), pairs AS (
  SELECT date, factor, round(value, 8) AS x, round(outcome, 8) AS y
  FROM wide UNPIVOT (value FOR factor IN (rsi, macd, mean_reversion)) WHERE outcome IS NOT NULL
), ranks AS (
  SELECT date, factor,
         rank() OVER (PARTITION BY date, factor ORDER BY x)
           + (count(*) OVER (PARTITION BY date, factor, x) - 1) / 2 AS x_rank,
         rank() OVER (PARTITION BY date, factor ORDER BY y)
           + (count(*) OVER (PARTITION BY date, factor, y) - 1) / 2 AS y_rank
  FROM pairs
)
SELECT date, factor, count(*) AS pairs,
       CASE WHEN var_pop(x_rank) > 0 AND var_pop(y_rank) > 0 THEN corr(x_rank, y_rank) END
         AS rank_correlation
FROM ranks GROUP BY date, factor HAVING count(*) >= 3
