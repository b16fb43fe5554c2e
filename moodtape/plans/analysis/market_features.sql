-- Each asset's daily features against the market-wide sentiment.
-- uses: market_mood_per_asset as moods, build_prices as bars, aligned_days
SELECT * FROM aligned_days
