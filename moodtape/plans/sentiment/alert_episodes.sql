-- uses: merge_periods
WITH alarms AS (
    SELECT * FROM merge_periods WHERE avg_sentiment < -0.3::DOUBLE
), starts AS (
    SELECT a.asset, a.date AS start_date
    FROM alarms a ANTI JOIN alarms b ON b.asset = a.asset AND b.date = a.date - 1
)
SELECT a.asset, start_date, max(date) AS end_date, count(*) AS n_days,
    min(avg_sentiment) AS min_sentiment, first(date ORDER BY avg_sentiment, date) AS worst_date
FROM alarms a ASOF JOIN starts s ON s.asset = a.asset AND s.start_date <= a.date
GROUP BY ALL
