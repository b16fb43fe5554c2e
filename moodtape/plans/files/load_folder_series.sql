-- uses: list_assets, unquoted_file_lines, price_file_lines
WITH moods AS (
    SELECT asset, cells[list_position(header, 'date')] AS written,
        try_cast(cells[list_position(header, 'avg_sentiment')] AS DOUBLE) AS mood
    FROM list_assets
    JOIN unquoted_file_lines ON file_name = 'daily_sentiment_' || asset || '_full.csv'
)
SELECT m.asset, p.date, if(isfinite(mood), mood, NULL) AS avg_sentiment, close
FROM moods m
JOIN price_file_lines p ON file_name = lower(m.asset) || '_prices.csv' AND p.date::VARCHAR = written
