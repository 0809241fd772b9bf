-- For every session and pair, the latest finite close of that session and the four before it.
-- uses: numbered_sessions
WITH current AS (
  FROM fx_quotes
  QUALIFY row_number() OVER (PARTITION BY pair_symbol, rate_date ORDER BY ingest_seq DESC) = 1
)
SELECT pair_symbol, s.date, max(c.rate_date) AS rate_date, arg_max(close_rate, c.rate_date) AS close
FROM current c
JOIN numbered_sessions q ON q.date = c.rate_date
JOIN numbered_sessions s ON s.session_no BETWEEN q.session_no AND q.session_no + 4
WHERE isfinite(close_rate) GROUP BY ALL
