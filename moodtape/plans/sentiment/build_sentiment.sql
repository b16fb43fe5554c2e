-- uses: route_posts, scored_mentions
SELECT asset, period, date, count(*) AS n_posts, sum(units) / (10000 * count(*)) AS avg_sentiment
FROM route_posts JOIN scored_mentions USING (asset, id)
GROUP BY ALL
