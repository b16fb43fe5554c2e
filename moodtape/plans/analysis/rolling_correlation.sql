-- uses: daily_features
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY asset ORDER BY date) AS place
    FROM daily_features WHERE complete
), spans AS (
    SELECT e.asset, e.date, m.date AS member_date, m.avg_sentiment AS s, m.ret AS r,
        rank() OVER (span ORDER BY s) - rank() OVER (span ORDER BY s DESC) AS s_rank,
        rank() OVER (span ORDER BY r) - rank() OVER (span ORDER BY r DESC) AS r_rank
    FROM placed e JOIN placed m ON m.asset = e.asset AND m.place BETWEEN e.place - 29 AND e.place
    WHERE e.place >= 30
    WINDOW span AS (PARTITION BY e.asset, e.date)
)
SELECT asset, date, min(member_date) AS from_date,
    if(min(s) < max(s) AND min(r) < max(r), corr(s, r), NULL) AS pearson,
    nullif(corr(s_rank, r_rank), 'NaN') AS spearman
FROM spans
GROUP BY ALL
