-- uses: clean_text
WITH tokens AS (
    SELECT id, unnest(list) AS token, unnest(range(len(list))) AS place
    FROM (SELECT id, string_split(c.clean_text, ' ') AS list FROM clean_text c)
), joined AS (
    SELECT id, string_agg(token, ' ' ORDER BY place) AS kept,
        string_agg(nullif(coalesce(lemma, token), '-PRON-'), ' ' ORDER BY place) AS based
    FROM tokens LEFT JOIN lemmas USING (token)
    WHERE token <> '' AND token NOT IN (SELECT token FROM word_lists WHERE list_name = 'stop')
    GROUP BY id
)
SELECT id, coalesce(kept, '') AS kept_text, coalesce(based, '') AS lemma_text
FROM clean_text LEFT JOIN joined USING (id)
