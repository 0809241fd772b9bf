-- The price report, numbered by ticker.
-- uses: price_position
SELECT *, row_number() OVER (ORDER BY ticker) AS row_no FROM price_position
