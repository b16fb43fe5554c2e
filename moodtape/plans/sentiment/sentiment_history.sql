-- uses: post_versions, version_matches, version_scores
WITH lives AS (
    SELECT id, fetched_at, lead(fetched_at) OVER (PARTITION BY id ORDER BY fetched_at) AS until
    FROM post_versions
), versions AS (
    SELECT asset, date, units, fetched_at, until
    FROM version_matches JOIN version_scores USING (id, fetched_at) JOIN lives USING (id, fetched_at)
), moments AS (
    SELECT DISTINCT asset, date, unnest([fetched_at, coalesce(until, fetched_at)]) AS known_from
    FROM versions
), states AS (
    SELECT m.asset, m.date, known_from, count(units) AS n_posts, coalesce(sum(units), 0) AS total
    FROM moments m LEFT JOIN versions v ON m.asset = v.asset AND m.date = v.date
        AND fetched_at <= known_from AND known_from < coalesce(until, 'infinity')
    GROUP BY ALL
), changes AS (
    SELECT * FROM states
    QUALIFY [n_posts, total] IS DISTINCT FROM
        lag([n_posts, total]) OVER (PARTITION BY asset, date ORDER BY known_from)
)
SELECT asset, date, known_from,
    lead(known_from) OVER (PARTITION BY asset, date ORDER BY known_from) AS known_to,
    n_posts, total / (10000 * n_posts) AS avg_sentiment
FROM changes
QUALIFY n_posts > 0
