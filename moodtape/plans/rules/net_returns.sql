-- What each day earns when the signal of the day before is traded, after costs.
-- uses: configured_settings as settings, baseline_positions
WITH delayed AS (
    SELECT *, lag(position, 1, 0) OVER (PARTITION BY asset, param_id ORDER BY date) AS held
    FROM baseline_positions
)
SELECT *,
    abs(held - lag(held, 1, 0) OVER (PARTITION BY asset, param_id ORDER BY date)) AS moved,
    ret * held - 0.001::DOUBLE * moved AS net
FROM delayed
