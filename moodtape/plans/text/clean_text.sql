-- uses: version_texts
SELECT id, text AS clean_text FROM version_texts WHERE is_current
