-- uses: current_bars
WITH curves AS (
    SELECT *, close / first(close) OVER w AS curve,
        max(close) OVER w / first(close) OVER w - curve AS fall
    FROM current_bars
    WHERE close > 0
    WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
SELECT ticker, count(*) AS n_days, max(date) AS last_date, arg_max(close, date) AS last_close,
    arg_max(curve, date) - 1 AS total_return, arg_max(fall, date) AS drawdown,
    max(fall) AS max_drawdown
FROM curves
GROUP BY ticker
