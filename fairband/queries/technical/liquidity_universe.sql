-- Every session's ten most traded tickers.
-- uses: average_dollar_volume, numbered_sessions
WITH members AS (
  SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY round(dollar_volume) DESC, ticker)
                    AS INT) AS liquidity_rank,
         ticker, dollar_volume
  FROM average_dollar_volume QUALIFY liquidity_rank <= 10
)
SELECT m.*, earlier.ticker IS NULL AS entered
FROM members m JOIN numbered_sessions s ON s.date = m.date
LEFT JOIN members earlier ON earlier.ticker = m.ticker AND earlier.date = s.previous_session
