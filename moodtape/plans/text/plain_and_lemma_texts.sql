-- Each post's text before and after preprocessing.
-- uses: clean_text, preprocess_text
SELECT id, false AS processed, c.clean_text AS text FROM clean_text c
UNION ALL
SELECT id, true, lemma_text FROM preprocess_text
