-- The returns over two and over ten closes.
-- uses: scaled_grid
SELECT ticker, date, base_close / lag(base_close, 1) OVER w - 1 AS daily_return,
       base_close / lag(base_close, 9) OVER w - 1 AS return_10
FROM scaled_grid WINDOW w AS (PARTITION BY ticker ORDER BY date)
