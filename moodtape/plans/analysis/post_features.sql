-- The daily features of the sentiment built from posts.
-- uses: merged_post_sentiment as moods, build_prices as bars, aligned_days
SELECT * FROM aligned_days
