-- The clean price store.
-- uses: usable_bars
SELECT ticker, date, close, volume, versions, CAST(year(date) * 100 + month(date) AS INT) AS yyyymm
FROM usable_bars
JOIN (SELECT ticker, bar_date AS date, count(DISTINCT ingest_seq) AS versions
      FROM daily_bars GROUP BY ALL) USING (ticker, date)
