-- uses: net_returns
SELECT asset, param_id, count(*) AS n_days, sum(moved)::BIGINT AS turnover,
    product(1 + strategy_return) - 1 AS same_day_return,
    product(1 + ret * held) - 1 AS next_day_return, product(1 + net) - 1 AS net_return,
    if(min(net) < max(net), avg(net) / stddev_samp(net) * sqrt(252), 0) AS net_sharpe
FROM net_returns
GROUP BY ALL
