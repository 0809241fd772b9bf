-- The labelled values of every page. Only the entities that the site uses are decoded.
-- uses: page_tables
WITH marked_up AS (
  SELECT ingest_seq, ticker, row_no, place,
         replace(regexp_replace(cell, '<[^>]*>', '', 'g'), '&nbsp;', ' ') AS text
  FROM page_tables, unnest(table_rows) WITH ORDINALITY AS r(tr, row_no),
       unnest(regexp_extract_all(tr, '(?is)<td\b.*?</td>')) WITH ORDINALITY AS c(cell, place)
  WHERE NOT blocked AND row_no IN (2, 3)
), cells AS (
  SELECT * REPLACE (trim(list_reduce(
           regexp_extract_all(text, '&#([0-9]+);', 1),
           lambda done, code: replace(done, '&#' || code || ';', chr(CAST(code AS INT))), text),
         E' \t\r\n') AS text)
  FROM marked_up
), labels AS (
  SELECT ingest_seq, ticker, text AS date_text,
         CAST(row_number() OVER (PARTITION BY ingest_seq ORDER BY place) AS INT) AS position
  FROM cells WHERE row_no = 2 AND text <> ''
)
SELECT l.ingest_seq, position, l.ticker, date_text,
       CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{1,2}')
            THEN last_day(TRY_CAST(date_text || '-01' AS DATE)) END AS date,
       TRY_CAST(v.text AS DOUBLE) AS forward_pe
FROM labels l JOIN cells v ON v.ingest_seq = l.ingest_seq AND row_no = 3 AND place = position + 1
WHERE regexp_full_match(v.text, '[-+.eE0-9]+') AND isfinite(forward_pe)
