-- uses: daily_features
WITH curves AS (
    SELECT asset, date, ret,
        product(1 + ret) OVER (PARTITION BY asset ORDER BY date) AS cum_buy_hold
    FROM daily_features WHERE complete
)
SELECT *, max(cum_buy_hold) OVER (PARTITION BY asset ORDER BY date) AS peak,
    peak - cum_buy_hold AS drawdown, if(peak > 0, drawdown / peak, NULL) AS relative_drawdown
FROM curves
