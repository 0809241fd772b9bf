-- Unbroken spells beyond an RSI threshold.
-- uses: published_rsi
WITH zoned AS (
  SELECT *, CASE WHEN rsi < 20 THEN 'oversold' WHEN rsi > 80 THEN 'overbought' END AS zone
  FROM published_rsi
), spells AS (
  SELECT *, max(date) OVER (PARTITION BY ticker) AS final_date,
         row_number() OVER (PARTITION BY ticker ORDER BY date)
           - row_number() OVER (PARTITION BY ticker, zone ORDER BY date) AS spell
  FROM zoned
)
SELECT ticker, min(date) AS first_date, max(date) AS last_date, zone, count(*) AS sessions,
       CASE WHEN zone = 'oversold' THEN min(rsi) ELSE max(rsi) END AS extreme_rsi,
       max(date) = final_date AS ongoing
FROM spells WHERE zone IS NOT NULL GROUP BY ticker, zone, spell, final_date
