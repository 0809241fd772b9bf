-- The newest readable quote per ticker and day.
-- uses: readable_payloads
SELECT * EXCLUDE (ingest_seq) FROM readable_payloads
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY ingest_seq DESC) = 1
