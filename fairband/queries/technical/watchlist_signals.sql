-- The next session's signals, ranked within each watchlist.
-- uses: daily_signals, mean_reversion, watchlist_tickers
SELECT list_id, s.* EXCLUDE (shorts, rsi_rank),
       score IS NOT NULL AND row_number() OVER (
         PARTITION BY list_id ORDER BY round(score, 8) DESC NULLS LAST, ticker) <= 2 AS shorts,
       row_number() OVER (PARTITION BY list_id ORDER BY rsi NULLS LAST, ticker) AS rsi_rank
FROM daily_signals s JOIN mean_reversion USING (ticker, date) JOIN watchlist_tickers USING (ticker)
