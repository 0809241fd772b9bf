-- Each list's distinct tickers and the place of their first mention.
WITH entries AS (
  SELECT list_id, place,
         regexp_replace(entry, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g') AS ticker
  FROM watchlists, unnest(string_split(custom_asset_list, ',')) WITH ORDINALITY AS e(entry, place)
), mentions AS (
  SELECT list_id, ticker, row_number() OVER (PARTITION BY list_id ORDER BY place) AS mention
  FROM entries WHERE ticker <> ''
)
SELECT list_id, ticker, CAST(min(mention) AS INT) AS position FROM mentions GROUP BY ALL
