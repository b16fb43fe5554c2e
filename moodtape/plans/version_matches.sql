-- Each fetch of a post once per asset that it matches.
-- uses: post_versions
SELECT a.asset, v.*
FROM (SELECT asset, keywords, unnest(list_distinct(subreddits)) AS subreddit FROM assets) a
JOIN post_versions v USING (subreddit)
WHERE len([k FOR k IN a.keywords IF contains(v.lowered, k)]) > 0
