-- Runs of sessions without a usable bar between a ticker's first bar and its last.
-- uses: usable_bars, current_bars, numbered_sessions
WITH lives AS (
  SELECT ticker, min(date) AS first_bar, max(date) AS last_bar FROM usable_bars GROUP BY ticker
), missing AS (
  SELECT l.ticker, s.date, c.ticker IS NOT NULL AS was_delivered,
         s.session_no - row_number() OVER (PARTITION BY l.ticker ORDER BY s.date) AS run
  FROM lives l
  JOIN numbered_sessions s ON s.date BETWEEN first_bar AND last_bar
  LEFT JOIN current_bars c ON c.ticker = l.ticker AND c.date = s.date
  ANTI JOIN usable_bars u ON u.ticker = l.ticker AND u.date = s.date
)
SELECT ticker, min(date) AS first_missing, max(date) AS last_missing,
       count(*) AS sessions_missing, count(*) FILTER (was_delivered) AS sessions_rejected
FROM missing GROUP BY ticker, run
