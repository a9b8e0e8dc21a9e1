WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT doc_id, text FROM documents
        UNION ALL BY NAME
        SELECT item_id::VARCHAR AS item_id, text FROM benchmark
    )
),
items AS (
    SELECT *, least(len(words), 10) AS width FROM texts WHERE doc_id IS NULL AND len(words) > 0
),
sized AS (
    SELECT *, unnest((SELECT list(DISTINCT width) FROM items)) AS width
    FROM texts WHERE doc_id IS NOT NULL
    UNION ALL
    SELECT * FROM items
),
places AS (
    SELECT * EXCLUDE (words), len(words) AS size, generate_subscripts(words, 1) AS place,
        unnest(words) AS word
    FROM sized
),
windows AS (
    SELECT doc_id, item_id, width, place, string_agg(word, ' ') OVER (
        PARTITION BY text_no, width ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING
    ) AS phrase
    FROM places
    QUALIFY place + width - 1 <= size
),
hits AS (
    SELECT found.doc_id, item.item_id, unnest(range(found.place, found.place + found.width)) AS hit
    FROM windows AS found JOIN windows AS item USING (phrase)
    WHERE found.doc_id IS NOT NULL AND item.doc_id IS NULL
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(hit) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts WHERE doc_id IS NOT NULL)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
