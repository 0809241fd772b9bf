-- Four periods by three statistics side by side, in the reporting currency.
-- uses: scan_earnings_estimates
SELECT ticker, date,
       max(eps_low) FILTER (period_code = '0q') AS analyst_eps_range_low_0q,
       max(eps_high) FILTER (period_code = '0q') AS analyst_eps_range_high_0q,
       max(eps_low) FILTER (period_code = '+1q') AS analyst_eps_range_low_p1q,
       max(eps_high) FILTER (period_code = '+1q') AS analyst_eps_range_high_p1q,
       max(eps_low) FILTER (period_code = '0y') AS analyst_eps_range_low_0y,
       max(eps_high) FILTER (period_code = '0y') AS analyst_eps_range_high_0y,
       max(eps_low) FILTER (period_code = '+1y') AS analyst_eps_range_low_p1y,
       max(eps_high) FILTER (period_code = '+1y') AS analyst_eps_range_high_p1y,
       max(eps_avg) FILTER (period_code = '0q') AS analyst_eps_range_avg_0q,
       max(eps_avg) FILTER (period_code = '+1q') AS analyst_eps_range_avg_p1q,
       max(eps_avg) FILTER (period_code = '0y') AS analyst_eps_range_avg_0y,
       max(eps_avg) FILTER (period_code = '+1y') AS analyst_eps_range_avg_p1y
FROM scan_earnings_estimates WHERE period_code IN ('0q', '+1q', '0y', '+1y')
GROUP BY ticker, date
