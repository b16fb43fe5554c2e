WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), placed AS (
    SELECT *, unnest(range(1, len(words) + 1)) AS place FROM texts
), windows AS (
    SELECT DISTINCT item_id::VARCHAR AS item_id, least(len(words), 10) AS size,
           array_to_string(words[place : place + 9], ' ') AS passage
    FROM placed
    WHERE doc_id IS NULL AND (place = 1 OR place + 9 <= len(words))
), passages AS (
    SELECT doc_id, place, size, array_to_string(words[place : place + size - 1], ' ') AS passage
    FROM placed, (SELECT DISTINCT size FROM windows)
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS place
    FROM passages JOIN windows USING (size, passage)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT hits.item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT hits.item_id, ',' ORDER BY hits.item_id), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id
