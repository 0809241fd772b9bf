-- Each page's title and the rows of its quarterly table, for pages whose tables are not nested.
WITH visible AS (
  SELECT DISTINCT ingest_seq, fetched_at, string_split(url, '/')[-1] AS ticker,
         regexp_replace(html, '(?is)<!--.*?-->|<script\b.*?</script>', '', 'g') AS html
  FROM forward_pe_pages
), cut AS (
  SELECT *, list_filter(
           regexp_split_to_array(regexp_replace(html, '(?i)<table\b', '</table><table', 'g'),
                                 '(?i)</table>'),
           lambda part: regexp_matches(part, '(?i:<thead\b[^>]*\sid)=["'']historical-quarter["'']')
         )[1] AS part
  FROM visible
)
SELECT ingest_seq, fetched_at, ticker, html IS NULL AS failed,
       coalesce(contains(regexp_extract(html, '(?is)<title>(.*?)</title>', 1),
                         'Attention Required!'), false) AS blocked,
       CASE WHEN starts_with(part, '<table')
            THEN regexp_extract_all(part, '(?is)<tr\b.*?</tr>') END AS table_rows
FROM cut
