-- uses: daily_features
SELECT asset, count(date) AS n_aligned, count(avg_sentiment + ret) AS n_usable,
    count(*) FILTER (complete) AS n_complete, min(date) AS first_date, max(date) AS last_date,
    CASE WHEN n_aligned = 0 THEN 'empty' WHEN n_usable = 0 THEN 'unusable' ELSE 'ok' END AS status
FROM assets LEFT JOIN daily_features USING (asset)
GROUP BY asset
