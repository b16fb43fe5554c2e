-- uses: version_matches
SELECT asset, period, id, subreddit, created_utc
FROM version_matches
JOIN study_periods ON created BETWEEN start_date::TIMESTAMP AND end_date::TIMESTAMP
WHERE is_current
