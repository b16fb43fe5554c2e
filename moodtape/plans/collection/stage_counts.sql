-- uses: post_versions, route_posts, cap_matches
WITH seen AS (
    SELECT asset, period, count(*) AS n
    FROM (SELECT asset, unnest(list_distinct(subreddits)) AS subreddit FROM assets)
    JOIN post_versions USING (subreddit)
    JOIN study_periods ON created BETWEEN start_date::TIMESTAMP AND end_date::TIMESTAMP
    WHERE is_current
    GROUP BY ALL
), matched AS (
    SELECT asset, period, count(*) AS n, count(DISTINCT floor(epoch(created_utc) / 86400)) AS days
    FROM route_posts GROUP BY ALL
), capped AS (
    SELECT asset, period, count(*) AS n, count(DISTINCT floor(epoch(created_utc) / 86400)) AS days
    FROM cap_matches GROUP BY ALL
)
SELECT asset, period, coalesce(seen.n, 0) AS n_seen,
    coalesce(matched.n, 0) AS n_matched, coalesce(matched.days, 0) AS n_days,
    coalesce(capped.n, 0) AS n_capped, coalesce(capped.days, 0) AS n_capped_days
FROM (SELECT asset, unnest((SELECT list(period) FROM study_periods)) AS period FROM assets)
LEFT JOIN seen USING (asset, period)
LEFT JOIN matched USING (asset, period)
LEFT JOIN capped USING (asset, period)
