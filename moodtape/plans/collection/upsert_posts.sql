SELECT id, title, selftext, score, num_comments, created_utc, subreddit, fetched_at,
    min(fetched_at) OVER (PARTITION BY id) AS first_fetched_at
FROM posts
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
