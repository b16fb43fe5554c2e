-- The sentiment built from posts, merged to one value per asset and day.
-- uses: build_sentiment
SELECT asset, date, avg_sentiment
FROM build_sentiment JOIN study_periods USING (period)
WHERE priority IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY asset, date ORDER BY priority, period) = 1
