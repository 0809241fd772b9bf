-- The mean dollar volume of five sessions.
-- uses: scaled_grid
SELECT ticker, date,
       coalesce(sum(base_close * base_volume) OVER w, 0) * price_scale / share_scale / 5
         AS dollar_volume
FROM scaled_grid WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS 4 PRECEDING)
