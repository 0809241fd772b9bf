-- The newest version of every corporate action, if its ratio is usable.
SELECT ticker, effective_date, kind, ratio
FROM corporate_actions
QUALIFY row_number() OVER (PARTITION BY ticker, effective_date, kind ORDER BY ingest_seq DESC) = 1
    AND isfinite(ratio) AND ratio > 0
