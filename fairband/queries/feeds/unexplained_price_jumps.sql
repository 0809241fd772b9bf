-- Moves of a quarter or more that remain after the actions between two bars.
-- uses: usable_bars, current_actions
WITH steps AS (
  SELECT ticker, date, lag(date) OVER w AS previous_date, close, lag(close) OVER w AS previous_close
  FROM usable_bars WINDOW w AS (PARTITION BY ticker ORDER BY date)
), explained AS (
  SELECT s.*, coalesce(product(a.ratio), 1) AS action_ratio
  FROM steps s
  LEFT JOIN current_actions a
    ON a.ticker = s.ticker AND a.effective_date > s.previous_date AND a.effective_date <= s.date
  GROUP BY ALL
)
SELECT *, close / (previous_close * action_ratio) - 1 AS move
FROM explained WHERE round(abs(move), 8) >= 0.25
