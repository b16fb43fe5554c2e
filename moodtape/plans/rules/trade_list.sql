-- uses: rule_curves
WITH runs AS (
    SELECT *, max(date) OVER (PARTITION BY asset, param_id) AS series_end,
        row_number() OVER (PARTITION BY asset, param_id ORDER BY date)
            - row_number() OVER (PARTITION BY asset, param_id, position ORDER BY date) AS run
    FROM rule_curves
)
SELECT asset, param_id, min(date) AS first_date, max(date) AS last_date,
    if(position = 1, 'long', 'short') AS side, count(*) AS n_days,
    product(1 + strategy_return) - 1 AS trade_return, max(date) = max(series_end) AS still_open
FROM runs
WHERE position <> 0
GROUP BY asset, param_id, position, run
