-- Runs of inserts of one value, and when each was in force.
WITH flagged AS (
  SELECT *, forward_pe IS DISTINCT FROM
            lag(forward_pe) OVER (PARTITION BY ticker, period_end ORDER BY ingest_seq) AS is_new
  FROM forward_pe_log WHERE isfinite(forward_pe)
), numbered AS (
  SELECT *, CAST(count(*) FILTER (is_new)
                 OVER (PARTITION BY ticker, period_end ORDER BY ingest_seq) AS INT) AS version
  FROM flagged
), versions AS (
  SELECT ticker, period_end AS date, version, min(forward_pe) AS forward_pe, count(*) AS inserts,
         min(ingest_seq) AS from_seq, arg_min(inserted_at, ingest_seq) AS valid_from
  FROM numbered GROUP BY ALL
)
SELECT ticker, date, version, forward_pe, lag(forward_pe) OVER w AS previous_forward_pe, inserts,
       from_seq, valid_from, lead(valid_from) OVER w AS valid_to
FROM versions WINDOW w AS (PARTITION BY ticker, date ORDER BY version)
