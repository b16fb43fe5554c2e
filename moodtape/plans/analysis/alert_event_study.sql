-- uses: daily_features
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY asset ORDER BY date) AS place
    FROM daily_features WHERE complete AND close > 0
), events AS (
    SELECT a.asset, a.avg_sentiment < -0.3::DOUBLE AS alert, (b.place - a.place)::INT AS horizon,
        b.close / a.close - 1 AS gain
    FROM placed a JOIN placed b ON a.asset = b.asset AND b.place - a.place IN (1, 5, 10)
)
SELECT asset, alert, horizon, count(*) AS n_events, avg(gain) AS mean_return,
    min(gain) AS worst_return, count(*) FILTER (gain > 0) / count(*) AS up_share
FROM events
GROUP BY ALL
