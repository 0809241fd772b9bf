-- The newest estimate per ticker, day and period.
SELECT ticker, quote_date AS date, period_code,
       CASE WHEN isfinite(eps_low) THEN eps_low END AS eps_low,
       CASE WHEN isfinite(eps_high) THEN eps_high END AS eps_high,
       CASE WHEN isfinite(eps_avg) THEN eps_avg END AS eps_avg
FROM earnings_estimates
QUALIFY row_number() OVER (PARTITION BY ticker, quote_date, period_code
                           ORDER BY ingest_seq DESC) = 1
