-- uses: daily_features
WITH curves AS (
    SELECT *, product(1 + ret) OVER (PARTITION BY asset, period ORDER BY date) AS curve
    FROM daily_features JOIN study_periods ON date BETWEEN start_date AND end_date
    WHERE complete
), falls AS (
    SELECT *, max(curve) OVER (PARTITION BY asset, period ORDER BY date) - curve AS fall FROM curves
)
SELECT asset, period, count(*) AS n_days, product(1 + ret) - 1 AS total_return,
    stddev_samp(ret) * sqrt(252) AS volatility,
    if(min(ret) < max(ret), avg(ret) / stddev_samp(ret) * sqrt(252), 0) AS sharpe,
    max(fall) AS max_drawdown
FROM falls
GROUP BY ALL
