-- uses: configured_settings as settings, baseline_positions
WITH daily AS (
    SELECT param_id, date, count(*) AS n_assets,
        count(*) FILTER (position = 1) AS n_long, count(*) FILTER (position = -1) AS n_short,
        avg(strategy_return) AS portfolio_return, avg(ret) AS benchmark_return
    FROM baseline_positions GROUP BY ALL
)
SELECT *, product(1 + portfolio_return) OVER w AS cum_portfolio,
    product(1 + benchmark_return) OVER w AS cum_benchmark
FROM daily
WINDOW w AS (PARTITION BY param_id ORDER BY date)
