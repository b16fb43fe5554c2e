-- uses: version_matches
WITH counted AS (
    SELECT asset, id, count(*) OVER (PARTITION BY asset) AS n FROM version_matches WHERE is_current
)
SELECT a.asset AS asset_a, b.asset AS asset_b, count(*) AS n_shared, a.n AS n_a, b.n AS n_b,
    count(*) / (a.n + b.n - count(*)) AS overlap
FROM counted a JOIN counted b ON a.id = b.id AND a.asset < b.asset
GROUP BY a.asset, b.asset, a.n, b.n
