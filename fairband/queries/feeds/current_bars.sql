-- The newest delivery of every bar, usable or not.
SELECT ticker, bar_date AS date, close_price AS close,
       CASE WHEN volume >= 0 THEN volume END AS volume, ingest_seq
FROM daily_bars
QUALIFY row_number() OVER (PARTITION BY ticker, bar_date ORDER BY ingest_seq DESC) = 1
