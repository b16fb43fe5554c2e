-- The clean text of each fetch of a post.
-- uses: post_versions
SELECT id, fetched_at, is_current,
    trim(regexp_replace(regexp_replace(regexp_replace(lowered,
        'http[^\t-\r\x1c-\x1f\x85\pZ]+', '', 'g'),
        '[^a-z\t-\r\x1c-\x1f\x85\pZ]', '', 'g'),
        '[^a-z]+', ' ', 'g')) AS text
FROM post_versions
