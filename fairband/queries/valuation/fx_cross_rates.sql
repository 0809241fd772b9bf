-- The best of all loop-free chains of pairs from each currency to the dollar.
-- uses: latest_fx_close
WITH RECURSIVE pairs AS (
  SELECT date, pair_symbol[1:3] AS base, pair_symbol[4:6] AS quote, close
  FROM latest_fx_close WHERE regexp_full_match(pair_symbol, '[A-Z]{6}=X') AND close > 0
), steps AS (
  SELECT date, base, quote, coalesce(d.close, i.close) AS rate
  FROM pairs d
  FULL JOIN (SELECT date, quote AS base, base AS quote, 1 / close AS close FROM pairs) i
    USING (date, base, quote)
), chains AS (
  SELECT date, base AS currency, [base, quote] AS stops, rate
  FROM steps WHERE quote = 'USD' AND base <> 'USD'
  UNION ALL
  SELECT c.date, s.base, list_prepend(s.base, stops), s.rate * c.rate
  FROM chains c JOIN steps s ON s.date = c.date AND s.quote = c.currency
  WHERE NOT list_contains(stops, s.base)
)
SELECT date, currency, array_to_string(stops, '>') AS path,
       CAST(len(stops) - 1 AS INT) AS hops, rate
FROM chains
QUALIFY row_number() OVER (PARTITION BY date, currency ORDER BY hops, path) = 1
