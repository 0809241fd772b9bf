-- Each quote day's twelve estimates in dollars.
-- uses: scan_quote_info, fx_rates_to_usd, pivot_estimates
SELECT ticker, date, currency, rate, COLUMNS('^analyst_eps_range_') * rate
FROM scan_quote_info
JOIN fx_rates_to_usd USING (currency, date)
LEFT JOIN pivot_estimates USING (ticker, date)
