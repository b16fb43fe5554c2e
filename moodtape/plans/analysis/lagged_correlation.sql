-- uses: daily_features
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY asset ORDER BY date) AS place FROM daily_features
), pairs AS (
    SELECT a.asset, (b.place - a.place)::INT AS lag, a.avg_sentiment AS s, b.ret AS r
    FROM placed a JOIN placed b ON a.asset = b.asset AND abs(b.place - a.place) <= 5
)
SELECT asset, lag, count(*) AS n_pairs,
    if(min(s) < max(s) AND min(r) < max(r), corr(s, r), NULL) AS pearson
FROM pairs
WHERE s + r IS NOT NULL
GROUP BY ALL
