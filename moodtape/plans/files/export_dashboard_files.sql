-- uses: merge_periods, build_prices
SELECT file_name, kind, asset, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date
FROM (
    SELECT 'daily_sentiment_' || asset || '_full.csv' AS file_name, 'sentiment' AS kind, asset, date
    FROM merge_periods
    UNION ALL
    SELECT lower(asset) || '_prices.csv', 'prices', asset, date FROM build_prices
)
WHERE regexp_full_match(asset, '[A-Z0-9]+')
GROUP BY ALL
