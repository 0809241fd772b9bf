-- The differences between two full runs: on the bars known at the run date's end, and on all bars.
-- uses: numbered_sessions, current_actions, next_session
WITH bars AS (
  SELECT side, ticker, date, session_no, close_price
  FROM daily_bars JOIN numbered_sessions ON date = bar_date, unnest(['old', 'new']) s(side)
  WHERE side = 'new' OR fetched_at < TIMESTAMPTZ '2024-06-22 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY side, ticker, date ORDER BY ingest_seq DESC) = 1
      AND isfinite(close_price) AND close_price > 0
), lives AS (
  SELECT side, ticker, min(session_no) + 1 AS first_no, max(session_no) + 1 AS last_no
  FROM bars GROUP BY ALL
), grid AS (
  SELECT l.side, l.ticker, s.date, close_price, coalesce(product(ratio), 1) AS step
  FROM lives l
  JOIN numbered_sessions s ON s.session_no BETWEEN first_no AND last_no
  LEFT JOIN bars b ON b.side = l.side AND b.ticker = l.ticker AND b.date = previous_session
  LEFT JOIN current_actions a
    ON a.ticker = l.ticker AND effective_date > previous_session AND effective_date <= s.date
  WHERE s.date <= (FROM next_session)
  GROUP BY ALL
), moves AS (
  SELECT side, ticker, date, close_price * step AS close, product(step) OVER w AS scale,
         (close_price - lag(close_price * step) OVER w) * step / scale AS base_move
  FROM grid WINDOW w AS (PARTITION BY side, ticker ORDER BY date)
), exact AS (
  SELECT side, ticker, date, close,
         CASE WHEN sum(abs(base_move)) OVER w * scale >= 1e-9
              THEN 100 * sum(greatest(base_move, 0)) OVER w / sum(abs(base_move)) OVER w END AS rsi
  FROM moves WINDOW w AS (PARTITION BY side, ticker ORDER BY date ROWS 12 PRECEDING)
), published AS (
  SELECT side, ticker, date, round_even(round(COLUMNS(['close', 'rsi']) * 1e8) / 1e6, 0) / 100
  FROM exact
)
SELECT ticker, date,
       CASE WHEN o.side IS NULL THEN 'added' WHEN n.side IS NULL THEN 'removed'
            WHEN (o.close, o.rsi) IS DISTINCT FROM (n.close, n.rsi) THEN 'changed' END AS change,
       o.close AS old_close, n.close AS new_close, o.rsi AS old_rsi, n.rsi AS new_rsi
FROM (FROM published WHERE side = 'old') o
FULL JOIN (FROM published WHERE side = 'new') n USING (ticker, date)
WHERE change IS NOT NULL
