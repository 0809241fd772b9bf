-- The latest finite insert of every ticker and quarter.
SELECT ticker, period_end AS date, forward_pe, ingest_seq,
       CAST(year(period_end) * 100 + month(period_end) AS INT) AS yyyymm
FROM forward_pe_log WHERE isfinite(forward_pe)
QUALIFY row_number() OVER (PARTITION BY ticker, period_end ORDER BY ingest_seq DESC) = 1
