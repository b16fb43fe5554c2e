SELECT asset, date, if(isnan(avg_sentiment), NULL, avg_sentiment) AS avg_sentiment, period
FROM sentiment_archive JOIN study_periods USING (period)
WHERE priority IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY asset, date ORDER BY priority, period) = 1
