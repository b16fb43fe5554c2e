-- uses: scored_mentions, asset_bars
SELECT asset, date, count(*) AS n_posts, sum(units) / (10000 * count(*)) AS avg_sentiment,
    close, volume, sum(units) < -3000 * count(*) AS alert
FROM scored_mentions JOIN asset_bars USING (asset, date)
GROUP BY ALL
