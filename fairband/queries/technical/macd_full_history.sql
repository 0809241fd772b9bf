-- The recursive line, signal and histogram, run close by close through each ticker's history.
-- uses: adjusted_bars
WITH RECURSIVE numbered AS MATERIALIZED (
  SELECT ticker, date, close, row_number() OVER (PARTITION BY ticker ORDER BY date) - 1 AS bar_no
  FROM adjusted_bars
), averages AS (
  SELECT ticker, max(date) AS date, max(bar_no) AS bar_no,
         avg(close) FILTER (bar_no >= 14) AS fast, avg(close) AS slow, fast - slow AS signal
  FROM numbered WHERE bar_no <= 25 GROUP BY ticker
  UNION ALL
  SELECT e.ticker, x.date, x.bar_no, (11 * fast + 2 * close) / 13 AS next_fast,
         (25 * slow + 2 * close) / 27 AS next_slow,
         signal + (next_fast - next_slow - signal)
           * CASE WHEN x.bar_no <= 33 THEN 1 / (x.bar_no - 24) ELSE 0.2 END
  FROM averages e JOIN numbered x ON x.ticker = e.ticker AND x.bar_no = e.bar_no + 1
)
SELECT ticker, date, fast - slow AS macd_line, signal AS signal_line,
       fast - slow - signal AS histogram
FROM averages WHERE bar_no >= 33
