-- The current bars that lie on a session and have a finite, positive close.
-- uses: current_bars, numbered_sessions
SELECT b.*, s.session_no
FROM current_bars b JOIN numbered_sessions s USING (date)
WHERE isfinite(close) AND close > 0
