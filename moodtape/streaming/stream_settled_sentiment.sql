-- uses: post_versions, version_matches, version_scores
WITH timely AS (
    SELECT id, created, fetched_at FROM post_versions
    WHERE epoch_us(fetched_at) - epoch_us(created_utc) BETWEEN 0 AND 7 * 86400000000
), counted AS (
    SELECT id, max(fetched_at) AS fetched_at FROM timely GROUP BY id, created
)
SELECT asset, date, count(*) AS n_posts, sum(units) / (10000 * count(*)) AS avg_sentiment,
    date + 1 + 7 <= (SELECT max(created) FROM timely) AS settled
FROM counted
JOIN version_matches USING (id, fetched_at)
JOIN version_scores USING (id, fetched_at)
GROUP BY asset, date
