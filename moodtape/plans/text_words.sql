-- The scored words of each distinct text in a result called texts.
SELECT text, row_number() OVER (ORDER BY text) AS text_id,
    [w FOR w IN string_split(text, ' ') IF length(w) > 1] AS list
FROM (SELECT DISTINCT text FROM texts)
