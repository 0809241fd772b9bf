-- The quotes of watched tickers.
-- uses: scan_quote_info, watchlist_tickers
SELECT * FROM scan_quote_info WHERE ticker IN (SELECT ticker FROM watchlist_tickers)
