-- The close and volume known before each session opened.
-- uses: scaled_grid
SELECT ticker, date, previous_session, base_close * price_scale AS close,
       base_volume / share_scale AS volume
FROM scaled_grid
