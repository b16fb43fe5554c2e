-- Each fetch of each post once, with its UTC times and lower-cased text.
SELECT *,
    make_timestamp(epoch_us(created_utc)) AS created,
    make_timestamp(epoch_us(created_utc))::DATE AS date,
    -- DuckDB drops the dot of a dotted capital I, which Unicode keeps.
    lower(replace(coalesce(title, '') || ' ' || coalesce(selftext, ''), chr(304), 'i' || chr(775)))
        AS lowered,
    fetched_at = max(fetched_at) OVER (PARTITION BY id) AS is_current
FROM (SELECT DISTINCT * FROM posts)
