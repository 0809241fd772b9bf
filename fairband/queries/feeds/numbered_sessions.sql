-- The calendar with each session's number and predecessor.
SELECT session_date AS date,
       row_number() OVER (ORDER BY session_date) AS session_no,
       lag(session_date) OVER (ORDER BY session_date) AS previous_session
FROM trading_sessions
