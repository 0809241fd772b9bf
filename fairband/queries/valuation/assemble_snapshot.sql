-- The snapshot of every watched ticker on every quote day.
-- uses: scan_quote_info, watchlist_tickers, daily_pe, forward_price_band, analyst_estimates_usd
WITH ranges AS (
  SELECT q.ticker, q.date, min(pe) AS pe_range_low_5y, max(pe) AS pe_range_high_5y
  FROM scan_quote_info q
  JOIN daily_pe p ON p.ticker = q.ticker AND p.date BETWEEN q.date - INTERVAL 60 MONTH AND q.date
  GROUP BY ALL
)
SELECT ticker, date, trailing_eps, q.forward_eps, trailing_pe, forward_pe,
       pe_range_low_5y, pe_range_high_5y, COLUMNS('^analyst_eps_range_(low|high)_'),
       forward_pe_perc_25, forward_pe_perc_50, forward_pe_perc_75,
       estimated_forward_price_low, estimated_forward_price_high,
       trailing_peg_ratio AS peg_ratio, COLUMNS('^analyst_eps_range_avg_')
FROM scan_quote_info q
JOIN forward_price_band USING (ticker, date)
JOIN analyst_estimates_usd USING (ticker, date)
LEFT JOIN ranges USING (ticker, date)
WHERE ticker IN (SELECT ticker FROM watchlist_tickers)
