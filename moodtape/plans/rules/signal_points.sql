-- uses: rule_curves
WITH bounds AS (
    SELECT asset, param_id, 0.98 * least(min(cum_strategy), min(cum_buy_hold)) AS y_min,
        1.02 * greatest(max(cum_strategy), max(cum_buy_hold)) AS y_max
    FROM rule_curves GROUP BY ALL
)
SELECT asset, param_id, date, alert AS is_alert, position = 1 AS is_long, position = -1 AS is_short,
    if(alert, cum_buy_hold, NULL) AS alert_level,
    if(position <> 0, cum_strategy, NULL) AS position_level, y_min, y_max
FROM rule_curves JOIN bounds USING (asset, param_id)
WHERE alert OR position <> 0
