-- uses: build_sentiment, cap_matches, scored_mentions
WITH capped AS (
    SELECT asset, period, date, count(*) AS n, sum(units) / (10000 * count(*)) AS capped_sentiment
    FROM cap_matches JOIN scored_mentions USING (asset, id)
    GROUP BY ALL
)
SELECT build_sentiment.*, coalesce(n, 0) AS n_capped, capped_sentiment
FROM build_sentiment LEFT JOIN capped USING (asset, period, date)
