-- The orders of every account, once for the whole market and once for the list that it follows.
-- uses: daily_signals, watchlist_signals, scan_portfolio
WITH ranked AS (
  SELECT 'market' AS universe, NULL AS list_id, * FROM daily_signals
  UNION ALL
  SELECT 'watchlist', * FROM watchlist_signals
), ideas AS (
  SELECT *, CASE WHEN rsi < 20 AND rsi_rank <= 5 THEN 'buy'
                 WHEN rsi > 80 AND rsi_rank > count(*) OVER (PARTITION BY list_id) - 5 THEN 'sell'
            END AS side
  FROM ranked QUALIFY side IS NOT NULL
), followers AS (
  SELECT account_id, NULL AS list_id FROM broker_accounts
  UNION ALL
  SELECT account_id, list_id FROM broker_accounts WHERE list_id IS NOT NULL
), sized AS (
  SELECT universe, f.account_id, date, ticker AS symbol, side, rsi_rank,
         CASE WHEN side = 'buy' THEN TRY_CAST(trunc(c.cash / 10 / nullif(close, 0)) AS BIGINT)
              WHEN p.unrealized_plpc >= 0.05 THEN p.qty END AS qty,
         CASE WHEN side = 'buy' THEN bollinger_lower ELSE bollinger_upper END AS limit_price
  FROM followers f
  JOIN ideas i ON i.list_id IS NOT DISTINCT FROM f.list_id
  JOIN (SELECT DISTINCT account_id, cash FROM scan_portfolio) c ON c.account_id = f.account_id
  LEFT JOIN scan_portfolio p ON p.account_id = f.account_id AND p.symbol = ticker
)
SELECT universe, account_id, date,
       CAST(row_number() OVER (PARTITION BY universe, account_id ORDER BY side DESC, rsi_rank)
            AS INT) AS seq,
       symbol, qty, side, 'limit' AS type, 'day' AS time_in_force, limit_price,
       true AS extended_hours
FROM sized WHERE qty > 0 AND limit_price IS NOT NULL
