-- uses: timely_mentions
SELECT asset, to_timestamp(opens) AS window_start, to_timestamp(opens + 86400) AS window_end,
    count(*) AS n_posts, sum(units) / (10000 * count(*)) AS avg_sentiment
FROM (
    SELECT *, (floor(epoch(created_utc) / 21600) - unnest(range(4))) * 21600 AS opens
    FROM timely_mentions
)
GROUP BY asset, opens
HAVING count(*) >= 3 AND sum(units) < -3000 * count(*)
