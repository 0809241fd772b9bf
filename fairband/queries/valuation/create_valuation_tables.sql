-- What the two catalog tables hold per month after the first load.
-- uses: scan_quote_info, compact_forward_pe
SELECT table_name, CAST(year(date) * 100 + month(date) AS INT) AS yyyymm, count(*) AS row_count,
       count(DISTINCT ticker) AS tickers, count(forward_pe) AS forward_pe_values
FROM (SELECT 'stock_financial_data' AS table_name, ticker, date, forward_pe FROM scan_quote_info
      UNION ALL
      SELECT 'stock_forward_pe_history', ticker, date, forward_pe FROM compact_forward_pe)
GROUP BY ALL
