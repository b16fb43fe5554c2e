-- uses: aggregate_daily_sentiment
SELECT * FROM aggregate_daily_sentiment
