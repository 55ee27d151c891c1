WITH texts AS (
  SELECT doc_id, NULL AS item_id, text FROM documents
  UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark
), worded AS (
  SELECT doc_id, item_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM texts
), item_places AS (
  SELECT item_id, words, least(len(words), 13) AS size, unnest(range(1, greatest(len(words) - 11, 2))) AS place
  FROM worded WHERE doc_id IS NULL AND len(words) > 0
), patterns AS (
  SELECT item_id, size, array_to_string(words[place:place + size - 1], ' ') AS pattern FROM item_places
), passages AS (
  SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS place,
    unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS pattern
  FROM worded, (SELECT DISTINCT size FROM patterns) WHERE doc_id IS NOT NULL
), hits AS (
  SELECT doc_id, item_id, unnest(range(place, place + size)) AS word
  FROM passages JOIN patterns USING (size, pattern)
), found AS (
  SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
    string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
  FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
  sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN found USING (doc_id) WHERE doc_id IS NOT NULL
