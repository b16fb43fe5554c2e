-- uses: merge_periods, asset_bars
WITH trading AS (
    SELECT asset, date, close FROM asset_bars WHERE close > 0
), carried AS (
    SELECT m.asset, t.date, m.avg_sentiment AS mood
    FROM merge_periods m ASOF JOIN trading t ON t.asset = m.asset AND t.date >= m.date
    WHERE t.date - m.date <= 7
)
SELECT asset, date, close, count(mood) AS n_days,
    if(abs(avg(mood)) <= 1e-12, 0, avg(mood)) AS avg_sentiment
FROM trading LEFT JOIN carried USING (asset, date)
GROUP BY ALL
