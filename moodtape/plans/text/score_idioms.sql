-- uses: idiom_matches, word_values, text_scores
WITH chosen AS (
    SELECT text_id, start, size, valence, list_position(list, 'but') AS first_but
    FROM idiom_matches JOIN text_words USING (text_id)
    WHERE taken
), covered AS (
    SELECT text_id, unnest(range(start, start + size)) AS place FROM chosen
), valued AS (
    SELECT text_id, v, false AS is_idiom FROM word_values ANTI JOIN covered USING (text_id, place)
    UNION ALL
    SELECT text_id,
        valence * CASE WHEN start < first_but THEN 0.5 WHEN start > first_but THEN 1.5 ELSE 1 END,
        true
    FROM chosen
), sums AS (
    SELECT text_id, sum(v) AS s, count(*) FILTER (is_idiom) AS n FROM valued GROUP BY ALL
)
SELECT id, coalesce(round(s / sqrt(s * s + 15), 4), 0) AS sentiment,
    text_scores.sentiment AS plain_sentiment, coalesce(n, 0) AS n_idioms
FROM texts JOIN text_scores USING (text) JOIN text_words USING (text) LEFT JOIN sums USING (text_id)
WHERE is_current
