-- The bars from 129 sessions before the two-week report through the run date.
-- uses: usable_bars, numbered_sessions, report_sessions
SELECT ticker, date, close, volume FROM usable_bars
WHERE date <= DATE '2024-06-21'
  AND session_no >= (SELECT session_no - 129
                     FROM numbered_sessions JOIN report_sessions ON date = first_session)
