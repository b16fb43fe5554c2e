-- Four rounds of product quantisation into four parts, by computing every distance.
WITH RECURSIVE kept AS MATERIALIZED (
    SELECT vec_id, label, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS whole,
        row_number() OVER (ORDER BY vec_id) - 1 AS number,
        (max(len(embedding)) OVER () + 3) // 4 AS width
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), cells AS MATERIALIZED (
    SELECT number, place // width AS part, place, coalesce(whole[place + 1], 0) AS x
    FROM (SELECT *, unnest(range(4 * width)) AS place FROM kept)
), fits AS (
    SELECT 0 AS step, number AS entry, part, place, x AS centre FROM cells WHERE number < 256
    UNION ALL
    SELECT step + 1, entry, part, place, coalesce(mean, centre)
    FROM fits LEFT JOIN (
        SELECT entry, place, floor(sum(x) / count(*))::BIGINT AS mean
        FROM cells JOIN (
            SELECT number, part, arg_min(entry, distance * 256 + entry) AS entry
            FROM (
                SELECT number, part, entry, sum((x - centre) * (x - centre)) AS distance
                FROM cells JOIN fits USING (part, place)
                GROUP BY ALL
            )
            GROUP BY number, part
        ) USING (number, part)
        GROUP BY ALL
    ) USING (entry, place)
    WHERE step < 4
), codebooks AS MATERIALIZED (
    SELECT * FROM fits WHERE step = 4
), distances AS (
    SELECT number, part, entry, sum((x - centre) * (x - centre)) AS distance
    FROM cells JOIN codebooks USING (part, place)
    GROUP BY ALL
), nearest AS (
    SELECT number, part, arg_min(entry, distance * 256 + entry) AS entry, min(distance) AS distance
    FROM distances
    GROUP BY number, part
)
SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
    sum(distance)::BIGINT AS error,
    (sum(sum(distance)) OVER (PARTITION BY label))::BIGINT AS label_error,
    (SELECT sha256(string_agg(centre, ',' ORDER BY part, entry, place)) FROM codebooks)
        AS codebooks_sha256
FROM kept JOIN nearest USING (number)
GROUP BY vec_id, label
