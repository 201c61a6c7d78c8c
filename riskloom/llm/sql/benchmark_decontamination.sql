-- Every window of every item, joined to the equally long word sequences of all documents.
WITH texts AS (
    SELECT row_number() OVER () AS row_id, * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id, text FROM documents
        UNION ALL BY NAME
        SELECT true AS is_item, coalesce(item_id::VARCHAR, '') AS item_id, text FROM benchmark
    )
), words AS (
    SELECT row_id, is_item, item_id, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM texts
), ahead AS (
    SELECT *, list(word) OVER (
        PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next_words
    FROM words
), windows AS (
    SELECT item_id, next_words AS phrase, len(next_words) AS size
    FROM ahead WHERE is_item AND len(next_words) = least(n_words, 10)
), hits AS (
    SELECT row_id, windows.item_id, unnest(range(place, place + sizes.size)) AS place
    FROM ahead
    JOIN (SELECT DISTINCT size FROM windows) AS sizes ON NOT is_item AND size <= len(next_words)
    JOIN windows ON phrase = next_words[:sizes.size]
), totals AS (
    SELECT row_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM hits GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    items IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (row_id)
WHERE NOT is_item
