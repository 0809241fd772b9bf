-- The report's factors over the two weeks that end with the next session.
-- uses: all_factors, report_sessions
SELECT * FROM all_factors SEMI JOIN report_sessions ON date BETWEEN first_session AND last_session
