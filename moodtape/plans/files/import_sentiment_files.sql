-- uses: unquoted_file_lines
WITH picked AS (
    SELECT
        regexp_extract(file_name, '^daily_sentiment_([^_]+)_(.+)\.csv$', ['asset', 'period']) AS n,
        line_number,
        cells[list_position(header, 'date')] AS written,
        try_cast(cells[list_position(header, 'avg_sentiment')] AS DOUBLE) AS mood
    FROM unquoted_file_lines
    WHERE NOT ends_with(file_name, '_full.csv')
)
SELECT n.asset AS asset, n.period AS period,
    try_cast(written AS DATE) AS date, if(isfinite(mood), mood, NULL) AS avg_sentiment
FROM picked
WHERE n.asset <> '' AND date::VARCHAR = written
QUALIFY line_number = max(line_number) OVER (PARTITION BY n, written)
