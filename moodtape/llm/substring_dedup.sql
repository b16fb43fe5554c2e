WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, words, unnest(range(1, len(words) + 1)) AS place FROM texts
), marked AS (
    SELECT doc_id, place, words[place] AS word,
           place + 34 <= len(words)
               AND count(*) OVER (PARTITION BY array_to_string(words[place : place + 34], ' ')) > 1
               AS starts_repeat
    FROM placed
), judged AS (
    SELECT doc_id, place, word,
           bool_or(starts_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM marked
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
