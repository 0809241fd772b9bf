-- Every day's trailing five-year P/E range.
-- uses: daily_pe
SELECT ticker, date, pe, min(pe) OVER w AS pe_low, max(pe) OVER w AS pe_high,
       count(*) OVER w AS days,
       CASE WHEN pe_high - pe_low >= 1e-9 THEN (pe - pe_low) / (pe_high - pe_low) END
         AS range_position
FROM daily_pe
WINDOW w AS (PARTITION BY ticker ORDER BY date RANGE INTERVAL 60 MONTH PRECEDING)
