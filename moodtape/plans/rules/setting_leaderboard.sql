-- uses: rule_metrics
SELECT param_id, count(*) AS n_assets, count(*) FILTER (excess > 1e-9) AS n_better,
    count(*) FILTER (excess < -1e-9) AS n_worse, avg(excess) AS mean_excess,
    median(sharpe) AS median_sharpe, avg(gross_exposure) AS mean_exposure
FROM (SELECT *, total_return - buy_hold_return AS excess FROM rule_metrics)
GROUP BY param_id
