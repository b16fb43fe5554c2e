-- uses: co_mentions
WITH RECURSIVE links AS (
    SELECT unnest([asset_a, asset_b]) AS asset, unnest([asset_b, asset_a]) AS other
    FROM co_mentions WHERE n_shared >= 3
), reach AS (
    SELECT asset, asset AS reached FROM assets
    UNION
    SELECT reach.asset, links.other FROM reach JOIN links ON links.asset = reach.reached
)
SELECT asset, min(reached) AS group_asset, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE links.asset = reach.asset) AS n_links
FROM reach
GROUP BY asset
