-- uses: scored_mentions
SELECT asset, date, count(*) AS n_posts, sum(units) / (10000 * count(*)) AS avg_sentiment
FROM scored_mentions
GROUP BY ALL
