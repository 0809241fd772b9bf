-- Every close against the latest band.
-- uses: usable_bars, forward_price_band
WITH placed AS (
  SELECT p.ticker, p.date, close, b.date AS band_date,
         estimated_forward_price_low AS band_low, estimated_forward_price_high AS band_high,
         CASE WHEN round(close, 8) < round(band_low, 8) THEN 'Below'
              WHEN round(close, 8) > round(band_high, 8) THEN 'Above' ELSE 'Within' END AS position
  FROM usable_bars p
  ASOF JOIN (FROM forward_price_band WHERE estimated_forward_price_low IS NOT NULL) b
    ON b.ticker = p.ticker AND b.date <= p.date
)
SELECT *, coalesce(position <> lag(position) OVER (PARTITION BY ticker ORDER BY date), false)
            AS crossed
FROM placed
