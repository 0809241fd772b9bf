-- Why a watched ticker is not in the price report.
-- uses: watchlist_tickers, latest_snapshot, complete_estimates
WITH holes AS (
  SELECT ticker, string_agg(measure, ',' ORDER BY measure) FILTER (value IS NULL) AS missing
  FROM latest_snapshot
  UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (ticker, latest_date))))
  GROUP BY ticker
)
SELECT w.ticker, count(*) AS lists,
       CASE WHEN h.ticker IS NULL THEN 'no_snapshot' WHEN missing IS NOT NULL THEN 'missing_measure'
            ELSE 'non_positive_eps' END AS reason,
       missing
FROM watchlist_tickers w LEFT JOIN holes h ON h.ticker = w.ticker
WHERE w.ticker NOT IN (SELECT ticker FROM complete_estimates)
GROUP BY ALL
