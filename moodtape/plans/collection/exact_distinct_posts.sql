-- The true counts that approx_distinct_posts estimates.
SELECT subreddit, fetch_month, count(*) AS n_rows, count(DISTINCT id) AS n_posts
FROM (
    SELECT subreddit, id,
        unnest([strftime(make_timestamp(epoch_us(fetched_at)), '%Y-%m'), 'all']) AS fetch_month
    FROM posts
)
GROUP BY ALL
