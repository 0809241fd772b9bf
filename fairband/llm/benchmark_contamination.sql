-- The words of each document that lie in a ten-word window of a benchmark item, and those items.
WITH spelt AS (
  SELECT is_item, id,
         regexp_extract_all(
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark)
), windows AS (
  SELECT id AS item_id, least(len(words), 10) AS length,
         unnest([words[i : i + 9] FOR i IN range(1, greatest(len(words) - 8, 2))]) AS gram
  FROM spelt WHERE is_item AND len(words) > 0
), places AS (
  SELECT id, unnest(range(1, len(words) - length + 2)) AS start,
         unnest([words[i : i + length - 1] FOR i IN range(1, len(words) - length + 2)]) AS gram
  FROM spelt, (SELECT DISTINCT length FROM windows) WHERE NOT is_item
), hits AS (
  SELECT id, CAST(item_id AS VARCHAR) AS item, unnest(range(start, start + length)) AS place
  FROM places JOIN windows USING (gram)
), found AS (
  SELECT id, count(DISTINCT place) AS hit, list_sort(list_distinct(list(item))) AS items
  FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM spelt LEFT JOIN found USING (id)
WHERE NOT is_item
