-- uses: configured_settings as settings, baseline_positions
SELECT asset, param_id, date, proba, anomaly, alert, position, strategy_return,
    product(1 + strategy_return) OVER w AS cum_strategy, product(1 + ret) OVER w AS cum_buy_hold
FROM baseline_positions
WINDOW w AS (PARTITION BY asset, param_id ORDER BY date)
