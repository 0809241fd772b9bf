-- Bars restated for the actions between their date and the view date.
-- uses: usable_bars, current_actions
SELECT b.ticker, date, b.close * coalesce(product(ratio), 1) AS close,
       b.volume / coalesce(product(ratio) FILTER (kind = 'split'), 1) AS volume,
       coalesce(product(ratio), 1) AS price_factor
FROM usable_bars b
LEFT JOIN current_actions a
  ON a.ticker = b.ticker AND effective_date > date AND effective_date <= DATE '2024-06-24'
WHERE date <= DATE '2024-06-24'
GROUP BY b.ticker, date, b.close, b.volume
