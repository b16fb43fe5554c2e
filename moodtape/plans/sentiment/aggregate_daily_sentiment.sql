-- uses: post_versions, version_scores
SELECT date, count(*) AS n_posts, sum(units) / (10000 * count(*)) AS avg_sentiment
FROM post_versions JOIN version_scores USING (id, fetched_at)
WHERE is_current
GROUP BY date
