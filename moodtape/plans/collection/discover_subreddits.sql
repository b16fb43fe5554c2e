-- uses: post_versions
WITH configured AS (
    SELECT asset, subreddits, unnest(list_distinct(keywords)) AS keyword FROM assets
), current_posts AS (
    SELECT *, count(*) OVER (PARTITION BY subreddit) AS n_posts FROM post_versions WHERE is_current
)
SELECT asset, subreddit, coalesce(list_contains(subreddits, subreddit), false) AS followed,
    count(DISTINCT id) AS n_mentions,
    count(DISTINCT id) FILTER (
        regexp_matches(lowered, '(^|[^a-z0-9])' || regexp_escape(keyword) || '([^a-z0-9]|$)')
    ) AS n_whole_word,
    n_posts
FROM configured JOIN current_posts ON keyword <> '' AND contains(lowered, keyword)
GROUP BY ALL
