-- Importance resampling, by forming every word and pair of words and taking its CRC bit by bit.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, in_corpus, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT doc_id, true AS in_corpus, text FROM documents
        UNION ALL SELECT NULL, false, text FROM benchmark
    )
), runs AS MATERIALIZED (
    SELECT number, in_corpus, unnest([word, word || ' ' || following_word]) AS feature
    FROM (
        SELECT number, in_corpus, unnest(words) AS word, unnest(words[2:]) AS following_word
        FROM texts
    )
), buckets AS MATERIALIZED (
    -- 3988292384 is the reflected polynomial of CRC-32.
    SELECT feature, xor(4294967295, list_reduce(
        flatten([
            [('0x' || digits)::BIGINT, 0, 0, 0, 0, 0, 0, 0]
            FOR digits IN regexp_extract_all(hex(encode(feature)), '..')
        ]),
        lambda crc, fed: xor(xor(crc, fed) >> 1, (xor(crc, fed) & 1) * 3988292384),
        4294967295
    )) % 10000 AS bucket
    FROM (SELECT DISTINCT feature FROM runs WHERE feature IS NOT NULL)
), features AS MATERIALIZED (
    SELECT number, in_corpus, bucket FROM runs JOIN buckets USING (feature)
), counts AS (
    SELECT bucket, count_if(in_corpus)::DOUBLE AS s, count_if(NOT in_corpus)::DOUBLE AS t
    FROM features GROUP BY bucket
), gains AS (
    SELECT bucket, floor(1000 * ln(
        (t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000))
    )) AS gain
    FROM counts
), weights AS (
    SELECT number, count(*) AS n, floor(sum(gain) / count(*))::BIGINT AS mean_gain
    FROM features JOIN gains USING (bucket) GROUP BY number
), scored AS (
    SELECT doc_id, len(words) >= 20 AS eligible, coalesce(n, 0) AS n_features,
        coalesce(mean_gain, 0) AS weight,
        ('0x' || left(sha256(concat('7:', doc_id)), 8))::BIGINT::DOUBLE AS h,
        weight + floor(-1000 * ln(-ln((h + 0.5) / 4294967296)))::BIGINT AS score
    FROM texts LEFT JOIN weights USING (number) WHERE in_corpus
), placed AS (
    SELECT *, count(*) FILTER (eligible) OVER () * 25 // 100 AS n_drawn,
        row_number() OVER (ORDER BY eligible DESC, score DESC, doc_id NULLS LAST) AS place
    FROM scored
)
SELECT doc_id, n_features, weight, score, CASE WHEN place <= n_drawn THEN place END AS rank
FROM placed
