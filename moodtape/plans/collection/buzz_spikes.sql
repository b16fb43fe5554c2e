-- uses: version_matches
WITH daily AS (
    SELECT asset, date, count(*) AS n_posts FROM version_matches WHERE is_current GROUP BY ALL
), compared AS (
    SELECT d.asset, d.date, d.n_posts,
        coalesce(sum(e.n_posts) FILTER (e.date >= d.date - 28), 0)::BIGINT AS prior_posts
    FROM daily d JOIN daily e ON e.asset = d.asset AND e.date < d.date
    GROUP BY ALL
    HAVING min(e.date) <= d.date - 28
)
SELECT *, 28 * n_posts / nullif(prior_posts, 0) AS ratio
FROM compared
WHERE n_posts >= 5 AND 28 * n_posts > 3 * prior_posts
