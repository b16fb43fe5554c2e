-- uses: build_sentiment, scored_mentions
WITH chosen AS (
    SELECT * FROM study_periods WHERE priority IS NOT NULL ORDER BY priority, period LIMIT 1
)
SELECT *, false AS rebuilt FROM build_sentiment ANTI JOIN chosen USING (period)
UNION ALL
SELECT asset, period, date, count(*), sum(units) / (10000 * count(*)), true
FROM scored_mentions JOIN chosen ON date BETWEEN start_date AND end_date
GROUP BY asset, period, date
