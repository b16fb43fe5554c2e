-- Every match of a set phrase in each distinct text, and whether it is taken.
-- uses: version_texts as texts, text_words
WITH RECURSIVE tokens AS (
    SELECT text_id, unnest(list) AS token, unnest(range(1, len(list) + 1)) AS place FROM text_words
), parts AS (
    SELECT phrase, valence, len(list) AS size, unnest(list) AS token, unnest(range(size)) AS step
    FROM (SELECT *, string_split(phrase, ' ') AS list FROM idioms)
), matches AS MATERIALIZED (
    SELECT text_id, phrase, valence, size, place - step AS start
    FROM tokens JOIN parts USING (token)
    GROUP BY ALL
    HAVING count(*) = size
), walk AS (
    SELECT DISTINCT text_id, 0::BIGINT AS start, 0::BIGINT AS size FROM matches
    UNION ALL
    SELECT text_id, min(m.start), arg_min(m.size, [m.start, -m.size])
    FROM walk JOIN matches m USING (text_id)
    WHERE m.start >= walk.start + walk.size
    GROUP BY text_id
)
SELECT matches.*, walk.start IS NOT NULL AS taken
FROM matches LEFT JOIN walk USING (text_id, start, size)
