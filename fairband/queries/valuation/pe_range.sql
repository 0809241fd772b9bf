-- The extremes of the daily P/E over one, two and five years.
-- uses: daily_pe
SELECT ticker, years || 'y' AS period, min(pe) AS pe_low, max(pe) AS pe_high,
       first(date ORDER BY round(pe, 8), date) AS low_date,
       first(date ORDER BY round(pe, 8) DESC, date) AS high_date, count(*) AS days
FROM daily_pe
JOIN (VALUES (1), (2), (5)) p(years)
  ON date BETWEEN DATE '2024-06-21' - to_years(years) AND DATE '2024-06-21'
GROUP BY ALL
