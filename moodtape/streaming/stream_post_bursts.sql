-- uses: timely_mentions
WITH gaps AS (
    SELECT *, epoch_us(created_utc)
        - lag(epoch_us(created_utc)) OVER (PARTITION BY asset ORDER BY created_utc) AS gap
    FROM timely_mentions
), numbered AS (
    SELECT *,
        count(*) FILTER (gap > 1800000000) OVER (PARTITION BY asset ORDER BY created_utc) AS burst
    FROM gaps
)
SELECT asset, min(created_utc) AS first_post, max(created_utc) AS last_post, count(*) AS n_posts,
    sum(units) / (10000 * count(*)) AS avg_sentiment
FROM numbered
GROUP BY asset, burst
HAVING count(*) >= 3
