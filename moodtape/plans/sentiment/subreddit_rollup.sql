-- uses: scored_mentions
SELECT
    CASE grouping(asset, subreddit, month)
        WHEN 0 THEN 'month' WHEN 1 THEN 'subreddit' WHEN 3 THEN 'asset' ELSE 'all'
    END AS level,
    asset, subreddit, month, count(*) AS n_mentions,
    count(*) FILTER (units > 0) AS n_positive, count(*) FILTER (units < 0) AS n_negative,
    sum(units) / (10000 * count(*)) AS avg_sentiment
FROM (SELECT *, date_trunc('month', date)::DATE AS month FROM scored_mentions)
GROUP BY ROLLUP (asset, subreddit, month)
HAVING count(*) > 0
