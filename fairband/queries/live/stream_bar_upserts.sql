-- The price store once all bars have arrived.
-- uses: usable_bars
SELECT * EXCLUDE (session_no) FROM usable_bars
