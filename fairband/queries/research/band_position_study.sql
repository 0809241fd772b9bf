-- The 20-session return that followed each band position, per month.
-- uses: scaled_grid, forward_price_band
WITH outcomes AS (
  SELECT ticker, date, round(base_close * price_scale, 8) AS close,
         lead(base_close, 20) OVER (PARTITION BY ticker ORDER BY date) / base_close - 1 AS outcome
  FROM scaled_grid
)
SELECT CAST(year(o.date) * 100 + month(o.date) AS INT) AS yyyymm,
       CASE WHEN close < round(estimated_forward_price_low, 8) THEN 'Below'
            WHEN close > round(estimated_forward_price_high, 8) THEN 'Above'
            ELSE 'Within' END AS position,
       count(*) AS samples, count(DISTINCT o.ticker) AS tickers, avg(outcome) AS mean_return,
       avg(CAST(outcome > 1e-9 AS DOUBLE)) AS up_share
FROM outcomes o
ASOF JOIN (FROM forward_price_band WHERE estimated_forward_price_low IS NOT NULL) b
  ON b.ticker = o.ticker AND b.date < o.date
WHERE outcome IS NOT NULL GROUP BY ALL
