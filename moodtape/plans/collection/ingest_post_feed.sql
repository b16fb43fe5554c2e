-- uses: feed_lines
SELECT id, title, selftext, score, num_comments, to_timestamp(floor(seconds)) AS created_utc,
    subreddit, fetched_at, line_id
FROM feed_lines
WHERE status = 'accepted'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, line_id DESC) = 1
