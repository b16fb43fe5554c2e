WITH expected AS (
    SELECT asset, p.period, (
        SELECT count(DISTINCT date) FROM price_bars b
        WHERE b.ticker = a.ticker AND date BETWEEN p.start_date AND p.end_date
    ) AS priced
    FROM (SELECT asset, ticker, unnest((SELECT list(s) FROM study_periods s)) AS p FROM assets) a
), found AS (
    SELECT asset, period, count(DISTINCT date) AS felt FROM sentiment_archive GROUP BY ALL
)
SELECT asset, period, coalesce(felt, 0) AS sentiment_days, coalesce(priced, 0) AS price_days,
    CASE
        WHEN priced IS NULL THEN 'unexpected'
        WHEN felt IS NULL THEN 'no_sentiment'
        WHEN priced = 0 THEN 'no_prices'
        ELSE 'ok'
    END AS status
FROM expected FULL JOIN found USING (asset, period)
