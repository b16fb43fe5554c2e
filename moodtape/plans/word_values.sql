-- The value v of each lexicon word of those texts in its context, by its place from 1.
-- uses: text_words
WITH tokens AS (
    SELECT text_id, unnest(list) AS token, unnest(range(1, len(list) + 1)) AS place,
        list_position(list, 'but') AS first_but
    FROM text_words
), roles AS (
    SELECT *,
        token IN (SELECT token FROM word_lists WHERE list_name = 'booster') AS boosts,
        token IN (SELECT token FROM word_lists WHERE list_name = 'dampener') AS dampens,
        token IN (SELECT token FROM word_lists WHERE list_name = 'negator') AS negates
    FROM tokens LEFT JOIN lexicon USING (token)
), effects AS (
    SELECT *,
        if(valence IS NULL, boosts::INT - dampens::INT, 0) * 0.293::DOUBLE AS push,
        if(valence IS NULL AND negates, -0.74, 1)::DOUBLE AS flip
    FROM roles
), context AS (
    SELECT *,
        lag(token, 1, '') OVER w AS word1, lag(token, 2, '') OVER w AS word2,
        lead(token, 1, '') OVER w AS next_word,
        lag(push, 1, 0) OVER w AS push1, lag(flip, 1, 1) OVER w AS flip1,
        lag(push, 2, 0) OVER w * 0.95 AS push2, lag(flip, 2, 1) OVER w AS flip2,
        lag(push, 3, 0) OVER w * 0.9 AS push3, lag(flip, 3, 1) OVER w AS flip3
    FROM effects
    WINDOW w AS (PARTITION BY text_id ORDER BY place)
), valued AS (
    SELECT text_id, place,
        (valence + if(valence < 0, -push1, push1)) * flip1 AS v1,
        (v1 + if(v1 < 0, -push2, push2)) * flip2 AS v2,
        (v2 + if(v2 < 0, -push3, push3)) * flip3 AS v3,
        v3 * if(word1 = 'least' AND word2 NOT IN ('at', 'very'), -0.74, 1)
            * CASE WHEN place < first_but THEN 0.5 WHEN place > first_but THEN 1.5 ELSE 1 END AS v
    FROM context
    WHERE valence IS NOT NULL AND NOT boosts AND NOT dampens
        AND NOT (token = 'kind' AND next_word = 'of')
)
SELECT text_id, place, v FROM valued
