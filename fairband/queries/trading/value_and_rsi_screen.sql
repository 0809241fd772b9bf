-- Where valuation and RSI agree.
-- uses: price_position, daily_signals
WITH judged AS (
  SELECT ticker, current_price, position, peg_ratio, rsi,
         CASE WHEN position = 'Below' AND rsi < 20 THEN 'cheap_oversold'
              WHEN position = 'Above' AND rsi > 80 THEN 'dear_overbought'
              ELSE 'neutral' END AS verdict
  FROM price_position JOIN daily_signals USING (ticker)
)
SELECT *, row_number() OVER (PARTITION BY verdict ORDER BY peg_ratio NULLS LAST, ticker) AS peg_rank
FROM judged
