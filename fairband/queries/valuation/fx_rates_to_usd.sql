-- The dollar rate of every reporting currency on every quote day.
-- uses: scan_quote_info, latest_fx_close
WITH needed AS (
  SELECT currency, date,
         (SELECT max(session_date) FROM trading_sessions WHERE session_date <= q.date) AS session
  FROM (SELECT DISTINCT currency, date FROM scan_quote_info) q
)
SELECT currency, n.date,
       CASE WHEN currency = 'USD' THEN 1 ELSE coalesce(d.close, 1 / nullif(i.close, 0), 1) END
         AS rate,
       CASE WHEN currency = 'USD' THEN 'same' WHEN d.close IS NOT NULL THEN 'direct'
            WHEN i.close <> 0 THEN 'inverse' ELSE 'default' END AS rate_source
FROM needed n
LEFT JOIN latest_fx_close d ON d.date = session AND d.pair_symbol = currency || 'USD=X'
LEFT JOIN latest_fx_close i ON i.date = session AND i.pair_symbol = 'USD' || currency || '=X'
