-- The estimates that have a quote on their day, in dollars.
-- uses: scan_quote_info, fx_rates_to_usd, scan_earnings_estimates
SELECT ticker, date, period_code, currency,
       eps_low * rate AS low_usd, eps_high * rate AS high_usd, eps_avg * rate AS avg_usd
FROM scan_earnings_estimates
JOIN scan_quote_info USING (ticker, date)
JOIN fx_rates_to_usd USING (currency, date)
