-- A cancellation for every open order, and a placement for every new one.
-- uses: daily_orders
SELECT account_id, 'cancel' AS action, CAST(place AS INT) AS seq, earlier.order_ref,
       earlier.symbol, earlier.side, earlier.qty, earlier.limit_price
FROM broker_accounts, unnest(open_orders) WITH ORDINALITY AS o(earlier, place)
WHERE earlier IS NOT NULL
UNION ALL
SELECT account_id, 'place', seq, NULL, symbol, side, qty, limit_price FROM daily_orders
