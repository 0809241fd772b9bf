-- Each account's market value by band position.
-- uses: scan_portfolio, current_prices, price_position
WITH valued AS (
  SELECT account_id, cash, symbol, position, qty * c.current_price AS value
  FROM scan_portfolio
  LEFT JOIN current_prices c ON c.ticker = symbol
  LEFT JOIN price_position r ON r.ticker = symbol
)
SELECT account_id, cash, count(symbol) AS holdings, count(symbol) - count(value) AS unvalued,
       coalesce(sum(value), 0) AS market_value,
       coalesce(sum(value) FILTER (position = 'Below'), 0) AS value_below,
       coalesce(sum(value) FILTER (position = 'Within'), 0) AS value_within,
       coalesce(sum(value) FILTER (position = 'Above'), 0) AS value_above,
       coalesce(sum(value) FILTER (position IS NULL), 0) AS value_unrated
FROM valued GROUP BY account_id, cash
