-- uses: route_posts, word_uses
WITH counts AS (
    SELECT asset, period, if(valence > 0, 'positive', 'negative') AS polarity, token,
        count(*) AS n_uses, count(DISTINCT id) AS n_posts
    FROM route_posts JOIN word_uses USING (id) JOIN lexicon USING (token)
    WHERE valence <> 0
    GROUP BY ALL
)
SELECT asset, period, polarity,
    row_number() OVER (PARTITION BY asset, period, polarity ORDER BY n_uses DESC, token)::INT
        AS token_rank,
    token, n_uses, n_posts
FROM counts
QUALIFY token_rank <= 10
