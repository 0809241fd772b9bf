-- Every account's cash and holdings as numbers.
WITH stripped AS (
  SELECT DISTINCT account_id, symbol,
         regexp_replace(COLUMNS(['cash', 'qty', 'unrealized_plpc']),
                        '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g')
  FROM broker_accounts LEFT JOIN broker_positions USING (account_id)
)
SELECT account_id, symbol,
       CASE WHEN regexp_full_match(cash, '[-+.eE0-9]+') AND isfinite(TRY_CAST(cash AS DOUBLE))
            THEN TRY_CAST(cash AS DOUBLE) END AS cash,
       CASE WHEN regexp_full_match(qty, '[-+]?[0-9]+') THEN TRY_CAST(qty AS BIGINT) END AS qty,
       CASE WHEN regexp_full_match(unrealized_plpc, '[-+.eE0-9]+')
             AND isfinite(TRY_CAST(unrealized_plpc AS DOUBLE))
            THEN TRY_CAST(unrealized_plpc AS DOUBLE) END AS unrealized_plpc
FROM stripped
