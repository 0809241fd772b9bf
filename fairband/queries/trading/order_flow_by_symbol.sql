-- The watchlist orders per symbol and side, against the symbol's usual trading.
-- uses: watchlist_orders, average_dollar_volume
SELECT symbol, side, count(*) AS order_count, CAST(sum(qty) AS BIGINT) AS shares,
       sum(qty * limit_price) AS notional, dollar_volume,
       notional / nullif(dollar_volume, 0) AS participation,
       first(account_id ORDER BY qty DESC, account_id) AS largest_account_id
FROM watchlist_orders o JOIN average_dollar_volume v ON v.ticker = o.symbol AND v.date = o.date
GROUP BY symbol, side, dollar_volume
