-- The rounded rows of the price report.
-- uses: complete_estimates, current_prices
WITH exact AS (
  SELECT ticker, current_price,
         CASE WHEN current_price < estimated_forward_price_low THEN 'Below'
              WHEN current_price > estimated_forward_price_high THEN 'Above'
              WHEN current_price IS NOT NULL THEN 'Within' END AS position,
         estimated_forward_price_low, estimated_forward_price_high,
         analyst_eps_range_avg_p1y * forward_pe_perc_25 AS estimated_1yr_forward_price_low,
         analyst_eps_range_avg_p1y * forward_pe_perc_50 AS estimated_1yr_forward_price_high,
         CASE WHEN forward_eps > trailing_eps
              THEN forward_pe / (100 * (forward_eps - trailing_eps) / trailing_eps)
         END AS peg_ratio,
         latest_date
  FROM complete_estimates LEFT JOIN current_prices USING (ticker)
)
SELECT ticker, round_even(round(current_price * 1e8) / 1e6, 0) / 100 AS current_price, position,
       round_even(round(COLUMNS('^(estimated|peg)_') * 1e8) / 1e6, 0) / 100, latest_date
FROM exact
