-- The baseline strategy's daily position under each row of a result called settings.
-- uses: daily_features
WITH signals AS (
    SELECT asset, date, avg_sentiment, ret,
        (1 + lag(avg_sentiment, 1, 0) OVER (PARTITION BY asset ORDER BY date)) / 2 AS proba,
        if(abs(ret) > 0.04::DOUBLE, -1, 1) AS anomaly
    FROM daily_features WHERE complete
)
SELECT *,
    use_alerts AND (avg_sentiment < sentiment_threshold OR anomaly = -1) AS alert,
    CASE
        WHEN enable_short AND avg_sentiment < short_threshold THEN -1
        WHEN proba <= proba_threshold THEN 0
        WHEN NOT use_alerts THEN 1
        WHEN enable_short THEN if(alert, 0, 1)
        ELSE if(alert, 1, 0)
    END AS position,
    ret * position AS strategy_return
FROM (SELECT *, unnest((SELECT list(s) FROM settings s), recursive := true) FROM signals)
