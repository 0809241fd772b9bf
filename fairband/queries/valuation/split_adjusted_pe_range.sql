-- The extremes of five years of daily P/E, with closes and earnings in the shares of the run date.
-- uses: usable_bars, quarterly_eps, current_actions
WITH figures AS (
  SELECT true AS is_close, ticker, date, close AS value FROM usable_bars
  UNION ALL SELECT false, ticker, period_end, eps FROM quarterly_eps
), restated AS (
  SELECT is_close, f.ticker, date, value * coalesce(product(ratio), 1) AS value
  FROM figures f
  LEFT JOIN current_actions a ON a.ticker = f.ticker AND kind = 'split'
    AND effective_date > date AND effective_date <= DATE '2024-06-21'
  GROUP BY is_close, f.ticker, date, value
), years AS (
  SELECT ticker, date,
         lag(value, 3) OVER w + lag(value, 2) OVER w + lag(value, 1) OVER w + value AS ttm_eps
  FROM restated WHERE NOT is_close
  WINDOW w AS (PARTITION BY ticker ORDER BY date)
  QUALIFY ttm_eps IS NOT NULL
), ratios AS (
  SELECT c.ticker, c.date, value / ttm_eps AS pe
  FROM restated c ASOF JOIN years y ON y.ticker = c.ticker AND y.date <= c.date
  WHERE is_close AND ttm_eps >= 1e-9 AND c.date BETWEEN DATE '2019-06-21' AND DATE '2024-06-21'
)
SELECT ticker, min(pe) AS pe_low, max(pe) AS pe_high,
       first(date ORDER BY round(pe, 8), date) AS low_date,
       first(date ORDER BY round(pe, 8) DESC, date) AS high_date, count(*) AS days
FROM ratios GROUP BY ticker
