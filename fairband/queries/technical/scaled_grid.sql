-- Every ticker's sessions with the bar of the session before. A base value times the price scale
-- of a later row is that value as seen from the later row.
-- uses: usable_bars, current_actions, numbered_sessions
WITH lives AS (
  SELECT ticker, min(session_no) + 1 AS first_no, max(session_no) + 1 AS last_no
  FROM usable_bars GROUP BY ticker
), scales AS (
  SELECT l.ticker, date, previous_session, session_no,
         coalesce(product(ratio ORDER BY effective_date, kind), 1) AS price_scale,
         coalesce(product(ratio) FILTER (kind = 'split'), 1) AS share_scale,
         coalesce(product(ratio ORDER BY effective_date, kind)
                  FILTER (effective_date <= previous_session), 1) AS bar_price_scale,
         coalesce(product(ratio) FILTER (effective_date <= previous_session AND kind = 'split'), 1)
           AS bar_share_scale
  FROM lives l
  JOIN numbered_sessions ON session_no BETWEEN first_no AND last_no
  LEFT JOIN current_actions a ON a.ticker = l.ticker AND effective_date <= date
  GROUP BY ALL
)
SELECT s.ticker, s.date, previous_session, s.session_no, price_scale, share_scale,
       close / bar_price_scale AS base_close, volume * bar_share_scale AS base_volume
FROM scales s LEFT JOIN usable_bars b ON b.ticker = s.ticker AND b.date = previous_session
