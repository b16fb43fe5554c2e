-- uses: idiom_matches
WITH found AS (
    SELECT id, phrase, taken
    FROM texts JOIN text_words USING (text) JOIN idiom_matches USING (text_id)
    WHERE is_current
)
SELECT phrase, valence, count(id) AS n_matches, count(id) FILTER (taken) AS n_taken,
    count(DISTINCT id) FILTER (taken) AS n_posts
FROM idioms LEFT JOIN found USING (phrase)
GROUP BY ALL
