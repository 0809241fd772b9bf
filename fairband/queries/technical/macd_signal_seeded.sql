-- The recursive signal line, run close by close through each window of 120 sessions.
-- uses: scaled_grid
WITH windows AS (
  SELECT ticker, date, price_scale,
         list(base_close) FILTER (base_close IS NOT NULL) OVER w AS closes,
         session_no - min(session_no) FILTER (base_close IS NOT NULL) OVER w + 1 AS span
  FROM scaled_grid WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS 119 PRECEDING)
)
SELECT ticker, date,
       CASE WHEN len(closes) = span AND span >= 34 THEN price_scale * list_reduce(
         [{fast: x, slow: x, signal: x, step: 0} FOR x IN closes[27:]],
         lambda e, x: {
           fast: (11 * e.fast + 2 * x.fast) / 13,
           slow: (25 * e.slow + 2 * x.slow) / 27,
           -- A running mean of the first nine differences, an exponential one afterwards.
           signal: e.signal + CASE WHEN e.step < 9 THEN 1 / (e.step + 1) ELSE 0.2 END
             * ((11 * e.fast + 2 * x.fast) / 13 - (25 * e.slow + 2 * x.slow) / 27 - e.signal),
           step: e.step + 1},
         {fast: list_avg(closes[15:26]), slow: list_avg(closes[1:26]),
          signal: list_avg(closes[15:26]) - list_avg(closes[1:26]), step: 1}
       ).signal END AS macdhist
FROM windows
