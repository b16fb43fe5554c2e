-- uses: post_versions
SELECT id, subreddit, created_utc,
    row_number() OVER (PARTITION BY subreddit ORDER BY created_utc DESC, id)::INT AS recency_rank
FROM post_versions
WHERE is_current
QUALIFY recency_rank <= 5000
