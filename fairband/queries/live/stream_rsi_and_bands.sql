-- The indicators of each ticker's last session.
-- uses: session_grid, rsi_history, bollinger_bands
SELECT ticker, date, close, rsi, bollinger_lower, bollinger_middle, bollinger_upper
FROM session_grid JOIN rsi_history USING (ticker, date) JOIN bollinger_bands USING (ticker, date)
QUALIFY date = max(date) OVER (PARTITION BY ticker)
