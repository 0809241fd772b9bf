-- The orders that the market-wide ranking gives.
-- uses: orders_by_universe
SELECT * EXCLUDE (universe) FROM orders_by_universe WHERE universe = 'market'
