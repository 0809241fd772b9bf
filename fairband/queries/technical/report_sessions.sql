-- The first and last session of the two-week report.
-- uses: next_session
SELECT coalesce(max(session_date) FILTER (session_date <= date - 14), min(session_date))
         AS first_session,
       date AS last_session
FROM next_session JOIN trading_sessions ON session_date <= date GROUP BY date
