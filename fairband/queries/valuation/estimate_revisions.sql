-- Changes of the average estimate from one quote day to the next.
-- uses: scan_earnings_estimates
SELECT ticker, period_code, date, lag(date) OVER w AS previous_date, eps_avg,
       lag(eps_avg) OVER w AS previous_eps_avg,
       (eps_avg - previous_eps_avg) / nullif(abs(previous_eps_avg), 0) AS change,
       CASE WHEN eps_avg > previous_eps_avg THEN 'up' ELSE 'down' END AS direction
FROM scan_earnings_estimates
WHERE period_code IN ('0q', '+1q', '0y', '+1y') AND eps_avg IS NOT NULL
WINDOW w AS (PARTITION BY ticker, period_code ORDER BY date)
QUALIFY eps_avg <> previous_eps_avg
