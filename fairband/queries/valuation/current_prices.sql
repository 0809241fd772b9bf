-- Each ticker's latest usable close up to the run date.
-- uses: usable_bars
SELECT ticker, arg_max(close, date) AS current_price
FROM usable_bars WHERE date <= DATE '2024-06-21' GROUP BY ticker
