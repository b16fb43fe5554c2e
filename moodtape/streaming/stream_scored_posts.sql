-- uses: version_matches, version_scores
SELECT asset, id, fetched_at, subreddit, created_utc, sentiment
FROM version_matches JOIN version_scores USING (id, fetched_at)
