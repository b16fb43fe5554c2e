-- Each line of the feed with its typed fields and its status.
WITH objects AS (
    SELECT line_id, fetched_at,
        CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END AS o
    FROM post_feed
), typed AS (
    SELECT *,
        if(json_type(o, '$.id') = 'VARCHAR', o ->> '$.id', NULL) AS id,
        if(json_type(o, '$.title') = 'VARCHAR', o ->> '$.title', NULL) AS title,
        if(json_type(o, '$.selftext') = 'VARCHAR', o ->> '$.selftext', NULL) AS selftext,
        if(json_type(o, '$.subreddit') = 'VARCHAR', o ->> '$.subreddit', NULL) AS subreddit,
        if(json_type(o, '$.score') LIKE '%BIGINT', try_cast(o ->> '$.score' AS BIGINT), NULL)
            AS score,
        if(json_type(o, '$.num_comments') LIKE '%BIGINT',
            try_cast(o ->> '$.num_comments' AS BIGINT), NULL) AS num_comments,
        if(json_type(o, '$.created_utc') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
            try_cast(o ->> '$.created_utc' AS DOUBLE), NULL) AS seconds
    FROM objects
)
SELECT *,
    CASE
        WHEN o IS NULL THEN 'malformed'
        WHEN coalesce(id, '') = '' THEN 'no_id'
        WHEN coalesce(subreddit, '') = '' THEN 'no_subreddit'
        WHEN seconds >= 0 AND seconds < 4102444800 THEN 'accepted'
        ELSE 'bad_time'
    END AS status
FROM typed
