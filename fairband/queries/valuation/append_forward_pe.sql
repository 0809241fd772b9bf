-- The landed log's finite values, and the dated values of watched tickers' pages.
-- uses: extract_forward_pe, watchlist_tickers
SELECT ticker, period_end AS date, forward_pe, false AS from_page, ingest_seq, 0 AS position
FROM forward_pe_log WHERE isfinite(forward_pe)
UNION ALL
SELECT ticker, date, forward_pe, true, ingest_seq, position FROM extract_forward_pe
WHERE date IS NOT NULL AND ticker IN (SELECT ticker FROM watchlist_tickers)
