-- Next-year estimates whose currency had no dollar quote, at the rate of a chain of pairs.
-- uses: scan_earnings_estimates, scan_quote_info, fx_rates_to_usd, fx_cross_rates, watchlist_tickers
WITH unconverted AS (
  SELECT ticker, date, currency, eps_avg
  FROM scan_earnings_estimates
  JOIN scan_quote_info USING (ticker, date)
  JOIN fx_rates_to_usd USING (currency, date)
  WHERE period_code = '+1y' AND eps_avg IS NOT NULL AND rate_source = 'default'
    AND ticker IN (SELECT ticker FROM watchlist_tickers)
)
SELECT ticker, u.date, u.currency, path, rate, eps_avg, eps_avg * rate AS avg_usd
FROM unconverted u
ASOF LEFT JOIN trading_sessions ON session_date <= u.date
LEFT JOIN fx_cross_rates c ON c.date = session_date AND c.currency = u.currency
