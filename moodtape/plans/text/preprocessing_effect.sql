-- uses: post_versions, plain_and_lemma_texts as texts, text_scores
WITH scores AS (
    SELECT id, max(units) FILTER (NOT processed) AS plain, max(units) FILTER (processed) AS after
    FROM texts JOIN text_scores USING (text)
    GROUP BY id
)
SELECT subreddit, count(*) AS n_posts, count(*) FILTER (plain <> after) AS n_changed,
    count(*) FILTER (sign(plain) * sign(after) = -1) AS n_flipped,
    avg(abs(plain - after)) / 10000 AS mean_abs_shift
FROM scores JOIN post_versions USING (id)
WHERE is_current
GROUP BY subreddit
