-- uses: current_bars
WITH earliest AS (
    SELECT ticker, date, first(if(isnan(close), NULL, close) ORDER BY fetched_at) AS first_close
    FROM price_bars GROUP BY ALL
)
SELECT *, close IS DISTINCT FROM first_close AS restated
FROM current_bars JOIN earliest USING (ticker, date)
