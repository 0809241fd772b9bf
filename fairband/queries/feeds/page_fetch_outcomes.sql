-- Whether each page gave values, or why not.
-- uses: page_tables, extract_forward_pe
SELECT ingest_seq, ticker,
       CASE WHEN failed THEN 'failed'
            WHEN blocked THEN 'blocked'
            WHEN table_rows IS NULL THEN 'no_table'
            WHEN len(table_rows) < 3 THEN 'too_few_rows'
            WHEN coalesce(dated, 0) = 0 THEN 'no_values'
            ELSE 'ok' END AS outcome,
       coalesce(dated, 0) AS value_count,
       outcome <> 'ok' AND ingest_seq = max(ingest_seq) OVER (PARTITION BY ticker) AS refetch
FROM page_tables
LEFT JOIN (SELECT ingest_seq, count(date) AS dated FROM extract_forward_pe GROUP BY ALL)
  USING (ingest_seq)
