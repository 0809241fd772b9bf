-- The orders that the followed lists give.
-- uses: orders_by_universe
SELECT * EXCLUDE (universe) FROM orders_by_universe WHERE universe = 'watchlist'
