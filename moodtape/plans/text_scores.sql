-- The sentiment of each distinct text in a result called texts, also in ten-thousandths.
-- uses: text_words, word_values
WITH sums AS (SELECT text_id, sum(v) AS s FROM word_values GROUP BY ALL)
SELECT text, coalesce(round(s / sqrt(s * s + 15), 4), 0) AS sentiment,
    (sentiment * 10000)::BIGINT AS units
FROM text_words LEFT JOIN sums USING (text_id)
