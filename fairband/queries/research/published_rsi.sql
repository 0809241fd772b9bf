-- The rounded RSI of every session, and the returns that followed it.
-- uses: rsi_history, returns_history
SELECT ticker, date, round_even(round(rsi * 1e8) / 1e6, 0) / 100 AS rsi,
       lead(daily_return, 1) OVER w AS after_1, lead(return_10, 9) OVER w AS after_9
FROM rsi_history JOIN returns_history USING (ticker, date)
WINDOW w AS (PARTITION BY ticker ORDER BY date)
