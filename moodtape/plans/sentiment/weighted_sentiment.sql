-- uses: scored_mentions
SELECT asset, date, count(*) AS n_posts, sum(weight)::BIGINT AS total_weight,
    sum(units) / (10000 * count(*)) AS avg_sentiment,
    sum(weight * units) / (10000 * sum(weight)) AS weighted_sentiment
FROM (SELECT *, 1 + greatest(score, 0) + greatest(num_comments, 0) AS weight FROM scored_mentions)
GROUP BY ALL
