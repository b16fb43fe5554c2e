-- The daily features of two results called moods and bars.
WITH filled AS (
    SELECT asset, date, avg_sentiment, close,
        close + high + low + open + volume IS NOT NULL AS full_bar,
        last_value(close IGNORE NULLS) OVER (PARTITION BY asset ORDER BY date) AS known_close
    FROM moods JOIN bars USING (asset, date)
), changes AS (
    SELECT *, known_close / nullif(lag(known_close) OVER w, 0) - 1 AS ret,
        avg_sentiment - lag(avg_sentiment) OVER w AS sentiment_change
    FROM filled
    WINDOW w AS (PARTITION BY asset ORDER BY date)
)
SELECT asset, date, avg_sentiment, close, ret, sentiment_change,
    if(lead(ret) OVER (PARTITION BY asset ORDER BY date) > 0, 1, 0) AS target, full_bar,
    full_bar AND avg_sentiment + ret + sentiment_change IS NOT NULL AS complete
FROM changes
