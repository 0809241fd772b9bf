-- Every payload that is a JSON object, typed. Of a repeated key the last counts.
WITH objects AS (
  SELECT DISTINCT ticker, quote_date AS date, ingest_seq, payload
  FROM quote_payloads
  WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
), members AS (
  SELECT o.ingest_seq, m.key,
         CASE WHEN m.type IN ('DOUBLE', 'BIGINT', 'UBIGINT')
               AND isfinite(TRY_CAST(m.value AS DOUBLE))
              THEN TRY_CAST(m.value AS DOUBLE) END AS number,
         CASE WHEN m.type = 'VARCHAR' THEN nullif(m.value ->> '$', '') END AS text
  FROM objects o, json_each(o.payload) m
  QUALIFY row_number() OVER (PARTITION BY o.ingest_seq, m.key ORDER BY m.id DESC) = 1
)
SELECT ticker, date, ingest_seq,
       max(number) FILTER (key = 'trailingEps') AS trailing_eps,
       max(number) FILTER (key = 'forwardEps') AS forward_eps,
       max(number) FILTER (key = 'trailingPE') AS trailing_pe,
       max(number) FILTER (key = 'forwardPE') AS forward_pe,
       max(number) FILTER (key = 'trailingPegRatio') AS trailing_peg_ratio,
       coalesce(max(text) FILTER (key = 'financialCurrency'), max(text) FILTER (key = 'currency'),
                'USD') AS currency
FROM objects LEFT JOIN members USING (ingest_seq)
GROUP BY ticker, date, ingest_seq
