-- uses: net_returns
WITH months AS (
    SELECT DISTINCT asset, date_trunc('month', date)::DATE AS month FROM net_returns
), tried AS (
    SELECT asset, month, param_id,
        count(*) FILTER (date < month) AS n_past, count(*) FILTER (date >= month) AS n_days,
        product(1 + net) FILTER (date < month) - 1 AS past,
        product(1 + net) FILTER (date >= month) - 1 AS own,
        product(1 + ret) FILTER (date >= month) - 1 AS holding
    FROM months JOIN net_returns USING (asset)
    WHERE date < month + INTERVAL 1 MONTH
    GROUP BY asset, month, param_id
), compared AS (
    SELECT *, max(past) OVER same AS best_past, max(own) OVER same AS best
    FROM tried
    WINDOW same AS (PARTITION BY asset, month)
)
SELECT asset, month, n_past, n_days, param_id,
    if(abs(past) > 1e-12, past, 0) AS past_return, if(abs(own) > 1e-12, own, 0) AS month_return,
    if(abs(best) > 1e-12, best, 0) AS hindsight_return,
    if(abs(holding) > 1e-12, holding, 0) AS buy_hold_return
FROM compared
WHERE n_past >= 60 AND past >= best_past - 1e-9
QUALIFY param_id = min(param_id) OVER (PARTITION BY asset, month)
