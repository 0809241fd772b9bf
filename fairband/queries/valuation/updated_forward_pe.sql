-- The history after the pages of watched tickers have replaced the logged values.
-- uses: newest_page_values, compact_forward_pe, watchlist_tickers
SELECT ticker, date, coalesce(p.forward_pe, h.forward_pe) AS forward_pe, p.ingest_seq AS page_seq
FROM (FROM newest_page_values SEMI JOIN watchlist_tickers USING (ticker)) p
FULL JOIN compact_forward_pe h USING (ticker, date)
