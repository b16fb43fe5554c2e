-- uses: scored_mentions
SELECT asset, date,
    row_number() OVER (one_day ORDER BY sentiment, score DESC NULLS LAST, id)::INT AS post_rank,
    id, subreddit, title, sentiment, count(*) OVER one_day AS day_posts,
    sum(units) OVER one_day / (10000 * day_posts) AS day_sentiment
FROM scored_mentions
WINDOW one_day AS (PARTITION BY asset, date)
QUALIFY post_rank <= 3 AND sum(units) OVER one_day < -3000 * day_posts
