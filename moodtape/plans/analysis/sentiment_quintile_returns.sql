-- uses: daily_features
WITH days AS (
    SELECT *, lead(ret) OVER (PARTITION BY asset ORDER BY date) AS next_ret
    FROM daily_features
    QUALIFY complete AND next_ret IS NOT NULL
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY avg_sentiment, asset) AS k,
        count(*) OVER (PARTITION BY date) AS n
    FROM days
)
SELECT date, (5 * (k - 1) // n + 1)::INT AS quintile, count(*) AS n_assets,
    min(avg_sentiment) AS min_sentiment, max(avg_sentiment) AS max_sentiment,
    avg(next_ret) AS mean_next_return
FROM placed
GROUP BY ALL
