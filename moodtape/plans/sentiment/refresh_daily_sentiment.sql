-- uses: version_matches, version_scores, build_sentiment
WITH known AS (
    SELECT id, max(fetched_at) AS fetched_at
    FROM posts
    WHERE epoch_us(fetched_at) < epoch_us(TIMESTAMP '2025-03-15')
    GROUP BY id
), earlier AS (
    SELECT asset, period, date, count(*) AS n, sum(units) / (10000 * count(*)) AS mean
    FROM known
    JOIN version_matches USING (id, fetched_at)
    JOIN version_scores USING (id, fetched_at)
    JOIN study_periods ON created BETWEEN start_date::TIMESTAMP AND end_date::TIMESTAMP
    GROUP BY ALL
)
SELECT asset, period, date, coalesce(b.n_posts, 0) AS n_posts, avg_sentiment,
    CASE
        WHEN n IS NULL THEN 'added'
        WHEN b.n_posts IS NULL THEN 'removed'
        WHEN n <> b.n_posts OR mean <> avg_sentiment THEN 'updated'
        ELSE 'kept'
    END AS change
FROM build_sentiment b FULL JOIN earlier USING (asset, period, date)
