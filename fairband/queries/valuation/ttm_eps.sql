-- The sum of each quarter's EPS and that of the three quarters before it.
-- uses: quarterly_eps
SELECT ticker, period_end, eps,
       lag(eps, 3) OVER w + lag(eps, 2) OVER w + lag(eps, 1) OVER w + eps AS ttm_eps
FROM quarterly_eps
WINDOW w AS (PARTITION BY ticker ORDER BY period_end)
QUALIFY ttm_eps IS NOT NULL
