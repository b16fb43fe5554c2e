SELECT asset, lower(asset) || '_prices.csv' IN (SELECT file_name FROM csv_files) AS has_prices,
    row_number() OVER (ORDER BY asset)::INT AS list_rank
FROM (
    SELECT regexp_extract(file_name, '^daily_sentiment_(.+)_full\.csv$', 1) AS asset FROM csv_files
)
WHERE asset <> ''
