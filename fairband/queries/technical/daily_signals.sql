-- The published signals of the next session.
-- uses: signals_backfill, next_session
SELECT * EXCLUDE (buy_candidate, sell_candidate) FROM signals_backfill
WHERE date = (FROM next_session)
