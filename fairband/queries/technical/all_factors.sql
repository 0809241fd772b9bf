-- The report's factors side by side, over all history.
-- uses: average_dollar_volume, returns_history, rsi_history, macd_signal, macd_signal_seeded
-- uses: session_grid, bollinger_bands, mean_reversion
SELECT ticker, date, dollar_volume, daily_return, rsi, macd, macdhist, close,
       bollinger_lower, bollinger_middle, bollinger_upper, shorts
FROM session_grid
JOIN average_dollar_volume USING (ticker, date)
JOIN returns_history USING (ticker, date)
JOIN rsi_history USING (ticker, date)
JOIN macd_signal USING (ticker, date)
JOIN macd_signal_seeded USING (ticker, date)
JOIN bollinger_bands USING (ticker, date)
JOIN mean_reversion USING (ticker, date)
