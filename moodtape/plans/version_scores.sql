-- The sentiment of each fetch of a post.
-- uses: version_texts as texts, text_scores
SELECT id, fetched_at, sentiment, units FROM texts JOIN text_scores USING (text)
