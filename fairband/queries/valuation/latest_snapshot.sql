-- The latest non-null value of each measure that the price report needs.
-- uses: snapshot_backfill
WITH needed AS (
  SELECT ticker, date, estimated_forward_price_low, estimated_forward_price_high, forward_pe,
         forward_eps, trailing_eps, forward_pe_perc_25, forward_pe_perc_50,
         analyst_eps_range_avg_p1y
  FROM snapshot_backfill WHERE date <= DATE '2024-06-21'
)
SELECT ticker, arg_max(COLUMNS(* EXCLUDE (ticker, date)), date), max(date) AS latest_date
FROM needed GROUP BY ticker
