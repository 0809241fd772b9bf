-- The five least ranks of every watchlist.
-- uses: watchlist_signals
SELECT list_id, ticker, date, rsi, rsi_rank FROM watchlist_signals WHERE rsi_rank <= 5
