-- The first session after the run date.
SELECT min(session_date) AS date FROM trading_sessions WHERE session_date > DATE '2024-06-21'
