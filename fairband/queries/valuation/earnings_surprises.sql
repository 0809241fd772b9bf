-- Reported EPS against the last estimate made in the quarter's final 60 days.
-- uses: quarterly_eps, scan_earnings_estimates
SELECT ticker, period_end, date AS estimate_date, eps, eps_avg,
       (eps - eps_avg) / nullif(abs(eps_avg), 0) AS surprise,
       CASE WHEN eps_low IS NULL OR eps_high IS NULL THEN NULL
            WHEN eps < eps_low THEN 'Below' WHEN eps > eps_high THEN 'Above' ELSE 'Within' END
         AS position
FROM quarterly_eps JOIN scan_earnings_estimates USING (ticker)
WHERE eps IS NOT NULL AND period_code = '0q' AND eps_avg IS NOT NULL
  AND date BETWEEN period_end - 60 AND period_end
QUALIFY row_number() OVER (PARTITION BY ticker, period_end ORDER BY date DESC) = 1
