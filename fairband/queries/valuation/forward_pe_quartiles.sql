-- Each ticker's interpolated quartiles over its whole history.
-- uses: compact_forward_pe
SELECT ticker, count(*) AS quarters,
       CASE WHEN quarters >= 4 THEN quantile_cont(forward_pe, 0.25) END AS forward_pe_perc_25,
       CASE WHEN quarters >= 4 THEN quantile_cont(forward_pe, 0.5) END AS forward_pe_perc_50,
       CASE WHEN quarters >= 4 THEN quantile_cont(forward_pe, 0.75) END AS forward_pe_perc_75
FROM compact_forward_pe GROUP BY ticker
