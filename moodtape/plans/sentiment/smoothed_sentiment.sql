-- uses: merge_periods
WITH observed AS (
    SELECT * FROM merge_periods WHERE avg_sentiment IS NOT NULL
), calendar AS (
    SELECT asset, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM observed GROUP BY asset
)
SELECT c.asset, c.date, max(o.avg_sentiment) FILTER (o.date = c.date) AS avg_sentiment,
    sum(o.avg_sentiment * pow(0.5, (c.date - o.date) / 7)) / sum(pow(0.5, (c.date - o.date) / 7))
        AS smoothed,
    (c.date - max(o.date))::INT AS days_stale
FROM calendar c JOIN observed o ON o.asset = c.asset AND o.date <= c.date
GROUP BY c.asset, c.date
