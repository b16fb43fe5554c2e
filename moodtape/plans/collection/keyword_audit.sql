-- uses: version_matches
WITH configured AS (
    SELECT asset, unnest(list_distinct(keywords)) AS keyword FROM assets
), hits AS (
    SELECT asset, keyword, id,
        regexp_matches(lowered, '(^|[^a-z0-9])' || regexp_escape(keyword) || '([^a-z0-9]|$)')
            AS whole,
        count(*) OVER (PARTITION BY asset, id) = 1 AS sole
    FROM configured JOIN version_matches USING (asset)
    WHERE is_current AND contains(lowered, keyword)
)
SELECT asset, keyword, count(id) AS n_posts,
    count(*) FILTER (whole) AS n_whole_word, count(*) FILTER (sole) AS n_sole
FROM configured LEFT JOIN hits USING (asset, keyword)
GROUP BY ALL
