WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM worded WHERE is_item AND len(words) > 0
), runs AS (
    SELECT is_item, id, width, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([array_to_string(words[i:i + width - 1], ' ')
                   FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM worded JOIN widths ON NOT is_item OR width = least(len(words), 13)
), hits AS (
    SELECT doc.id, item.id::VARCHAR AS item_id,
           unnest(range(doc.start, doc.start + doc.width)) AS position
    FROM runs AS doc JOIN runs AS item USING (run) WHERE item.is_item AND NOT doc.is_item
), totals AS (
    SELECT id, count(DISTINCT position) AS hit, list_sort(list_distinct(list(item_id))) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN totals USING (id) WHERE NOT is_item
