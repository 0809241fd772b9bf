-- The standard score of the ten-close return, and each session's two highest.
-- uses: returns_history
WITH scored AS (
  SELECT ticker, date,
         CASE WHEN stddev_samp(return_10) OVER w >= 1e-9
              THEN (return_10 - avg(return_10) OVER w) / stddev_samp(return_10) OVER w END AS score
  FROM returns_history WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS 119 PRECEDING)
)
SELECT *, score IS NOT NULL AND row_number() OVER (
            PARTITION BY date ORDER BY round(score, 8) DESC NULLS LAST, ticker) <= 2 AS shorts
FROM scored
