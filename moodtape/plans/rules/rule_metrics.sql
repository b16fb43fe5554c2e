-- uses: rule_curves
WITH falls AS (
    SELECT *, strategy_return AS r,
        max(cum_strategy) OVER (PARTITION BY asset, param_id ORDER BY date) - cum_strategy AS fall
    FROM rule_curves
)
SELECT asset, param_id, count(*) AS n_days, arg_max(cum_strategy, date) - 1 AS total_return,
    arg_max(cum_buy_hold, date) - 1 AS buy_hold_return, stddev_samp(r) * sqrt(252) AS volatility,
    if(min(r) < max(r), avg(r) / stddev_samp(r) * sqrt(252), 0) AS sharpe,
    max(fall) AS max_drawdown, avg(abs(position)) AS gross_exposure, avg(position) AS net_exposure
FROM falls
GROUP BY ALL
