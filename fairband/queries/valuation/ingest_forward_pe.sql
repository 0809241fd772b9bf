-- The stored history after loading all watched tickers' pages.
-- uses: updated_forward_pe
SELECT ticker, date, forward_pe, CAST(year(date) * 100 + month(date) AS INT) AS yyyymm
FROM updated_forward_pe
