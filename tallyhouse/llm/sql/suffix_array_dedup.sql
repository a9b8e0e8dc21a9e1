WITH texts AS (SELECT doc_id, encode(text) AS bytes FROM documents),
strings AS (
    SELECT doc_id, place, hex(bytes[place:place]) AS byte, bytes[place:place + 49] AS string
    FROM (SELECT *, unnest(generate_series(1, octet_length(bytes))) AS place FROM texts)
),
shared AS (
    SELECT string, min(doc_id) AS first_id FROM strings
    WHERE octet_length(string) = 50
    GROUP BY string HAVING max(doc_id) > first_id
),
judged AS (
    SELECT doc_id, place, byte, bool_or(coalesce(doc_id > first_id, false))
        OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM strings LEFT JOIN shared USING (string)
),
runs AS (
    SELECT *, lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS continues
    FROM judged
)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (removed AND NOT continues) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), '')))
        AS kept_sha256
FROM texts LEFT JOIN runs USING (doc_id)
GROUP BY doc_id
