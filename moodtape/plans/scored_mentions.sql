-- Each current post once per matching asset, with its sentiment.
-- uses: version_matches, version_scores
SELECT * FROM version_matches JOIN version_scores USING (id, fetched_at) WHERE is_current
