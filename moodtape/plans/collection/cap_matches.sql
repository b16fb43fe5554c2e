-- uses: route_posts, newest_posts
SELECT *,
    row_number() OVER (PARTITION BY asset, period, subreddit ORDER BY created_utc DESC, id)::INT
        AS match_rank
FROM route_posts SEMI JOIN newest_posts USING (id)
QUALIFY match_rank <= 1000
