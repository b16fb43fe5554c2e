-- The scored mentions of each post's first fetch within a day of its making.
-- uses: version_matches, version_scores
SELECT asset, created_utc, units
FROM (
    SELECT id, min(fetched_at) AS fetched_at
    FROM posts
    WHERE epoch_us(fetched_at) - epoch_us(created_utc) <= 86400000000
    GROUP BY id
)
JOIN version_matches USING (id, fetched_at)
JOIN version_scores USING (id, fetched_at)
