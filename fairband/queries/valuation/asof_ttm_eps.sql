-- Every close with the latest trailing earnings, and its P/E if those are a profit.
-- uses: usable_bars, ttm_eps
SELECT b.ticker, date, close, period_end, e.ttm_eps,
       CASE WHEN e.ttm_eps > 0 THEN close / e.ttm_eps END AS pe
FROM usable_bars b ASOF LEFT JOIN ttm_eps e ON b.ticker = e.ticker AND b.date >= e.period_end
