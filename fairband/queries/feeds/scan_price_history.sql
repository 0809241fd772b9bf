-- The closes of the five years up to the run date.
-- uses: usable_bars
SELECT ticker, date, close FROM usable_bars
WHERE date BETWEEN DATE '2019-06-21' AND DATE '2024-06-21'
