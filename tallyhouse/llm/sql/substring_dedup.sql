WITH texts AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
),
places AS (
    SELECT doc_id, len(words) AS size, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM texts
),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS phrase
    FROM places
),
starts AS (
    SELECT *, place + 12 <= size AND doc_id > min(doc_id) OVER (PARTITION BY phrase) AS repeats
    FROM windows
),
judged AS (
    SELECT doc_id, place, word,
        bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed
    FROM starts
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
