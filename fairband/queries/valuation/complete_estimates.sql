-- The profitable tickers that have every measure.
-- uses: latest_snapshot
SELECT * FROM latest_snapshot WHERE COLUMNS(*) IS NOT NULL AND trailing_eps > 0
