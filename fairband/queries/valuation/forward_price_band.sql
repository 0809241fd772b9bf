-- Each quote's expected earnings, priced at the quartiles of the history up to its day.
-- uses: scan_quote_info, compact_forward_pe
WITH known AS (
  SELECT q.ticker, q.date, forward_eps,
         CASE WHEN count(h.forward_pe) >= 4 THEN quantile_cont(h.forward_pe, [0.25, 0.5, 0.75]) END
           AS quartiles
  FROM scan_quote_info q LEFT JOIN compact_forward_pe h ON h.ticker = q.ticker AND h.date <= q.date
  GROUP BY ALL
)
SELECT ticker, date, forward_eps, quartiles[1] AS forward_pe_perc_25,
       quartiles[2] AS forward_pe_perc_50, quartiles[3] AS forward_pe_perc_75,
       forward_eps * quartiles[1] AS estimated_forward_price_low,
       forward_eps * quartiles[3] AS estimated_forward_price_high
FROM known
