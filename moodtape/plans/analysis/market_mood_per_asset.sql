-- The market-wide sentiment on each asset's trading days.
-- uses: aggregate_daily_sentiment, build_prices
SELECT asset, date, avg_sentiment FROM build_prices JOIN aggregate_daily_sentiment USING (date)
