-- uses: word_uses
SELECT token, count(*) AS approx_uses
FROM word_uses ANTI JOIN lexicon USING (token) ANTI JOIN word_lists USING (token)
GROUP BY token
QUALIFY count(*) * 1000 >= sum(count(*)) OVER ()
