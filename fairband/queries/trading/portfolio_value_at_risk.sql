-- The 13th greatest of each account's losses over 250 sessions, and the mean of those 13.
-- uses: scan_portfolio, current_prices, returns_history, next_session
WITH scenarios AS (
  SELECT session_date AS date FROM trading_sessions
  WHERE session_date <= (FROM next_session) ORDER BY date DESC LIMIT 250
), holdings AS (
  SELECT account_id, ticker, qty * current_price AS value
  FROM scan_portfolio JOIN current_prices ON ticker = symbol
  WHERE qty IS NOT NULL
), losses AS (
  SELECT account_id, sum(abs(value)) AS gross_value, count(daily_return) / count(*) AS coverage,
         -sum(value * coalesce(daily_return, 0)) AS loss
  FROM holdings CROSS JOIN scenarios LEFT JOIN returns_history USING (ticker, date)
  GROUP BY account_id, date
)
SELECT account_id, max(gross_value) AS gross_value, max(loss, 13)[13] AS value_at_risk,
       list_avg(max(loss, 13)) AS expected_shortfall, avg(coverage) AS coverage
FROM losses GROUP BY account_id
