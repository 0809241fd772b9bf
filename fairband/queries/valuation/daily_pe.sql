-- The days that have a P/E.
-- uses: asof_ttm_eps
SELECT * FROM asof_ttm_eps WHERE pe IS NOT NULL
