-- The five greatest ranks of every watchlist.
-- uses: watchlist_signals
SELECT list_id, ticker, date, rsi, rsi_rank FROM watchlist_signals
QUALIFY rsi_rank > count(*) OVER (PARTITION BY list_id) - 5
