-- The holdings among the overbought sell candidates of the list that their account follows.
-- uses: sell_candidates, daily_signals, scan_portfolio
SELECT account_id, symbol, qty, unrealized_plpc, bollinger_upper AS limit_price
FROM scan_portfolio
JOIN broker_accounts a USING (account_id)
JOIN sell_candidates c ON c.list_id = a.list_id AND c.ticker = symbol
JOIN daily_signals s ON s.ticker = symbol
WHERE c.rsi > 80
