-- The converted estimates once all quotes and estimates have arrived.
-- uses: normalize_currency
SELECT * FROM normalize_currency
