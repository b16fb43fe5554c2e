-- Every use of a word of two or more letters in a current post.
-- uses: clean_text
SELECT id, unnest([w FOR w IN string_split(c.clean_text, ' ') IF length(w) > 1]) AS token
FROM clean_text c
