-- The value that the pages last gave for every ticker and quarter.
-- uses: extract_forward_pe
SELECT ticker, date, forward_pe, ingest_seq FROM extract_forward_pe WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY ingest_seq DESC, position DESC) = 1
