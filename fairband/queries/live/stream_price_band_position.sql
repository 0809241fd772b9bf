-- Each ticker's newest usable delivery against its band.
-- uses: latest_snapshot
SELECT ticker, bar_date AS price_date, close_price AS current_price,
       estimated_forward_price_low, estimated_forward_price_high,
       CASE WHEN round(close_price, 8) < round(estimated_forward_price_low, 8) THEN 'Below'
            WHEN round(close_price, 8) > round(estimated_forward_price_high, 8) THEN 'Above'
            ELSE 'Within' END AS position
FROM daily_bars JOIN trading_sessions ON session_date = bar_date JOIN latest_snapshot USING (ticker)
WHERE isfinite(close_price) AND close_price > 0
  AND estimated_forward_price_low IS NOT NULL AND estimated_forward_price_high IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY bar_date DESC, ingest_seq DESC) = 1
