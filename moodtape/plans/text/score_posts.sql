-- uses: version_scores
SELECT id, arg_max(sentiment, fetched_at) AS sentiment FROM version_scores GROUP BY id
