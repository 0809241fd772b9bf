-- Each ticker's latest known measures once all payloads have arrived.
-- uses: readable_payloads
SELECT ticker, max(date) AS latest_date,
       arg_max(COLUMNS('^(trailing|forward)_'), (date, ingest_seq))
FROM readable_payloads GROUP BY ticker
