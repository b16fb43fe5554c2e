-- The four coefficients per asset over the report's days in aligned_days.
WITH ranked AS (
    SELECT asset, avg_sentiment AS s, close AS c, ret AS r,
        rank() OVER (a ORDER BY s) - rank() OVER (a ORDER BY s DESC) AS s_rank,
        rank() OVER (a ORDER BY c) - rank() OVER (a ORDER BY c DESC) AS c_rank,
        rank() OVER (a ORDER BY r) - rank() OVER (a ORDER BY r DESC) AS r_rank
    FROM aligned_days
    WHERE full_bar AND avg_sentiment + ret IS NOT NULL
        AND date BETWEEN DATE '2024-08-01' AND DATE '2024-12-31'
    WINDOW a AS (PARTITION BY asset)
)
SELECT asset, count(*) AS n_days,
    if(min(s) < max(s) AND min(c) < max(c), corr(s, c), NULL) AS pearson_close,
    if(min(s) < max(s) AND min(r) < max(r), corr(s, r), NULL) AS pearson_ret,
    nullif(corr(s_rank, c_rank), 'NaN') AS spearman_close,
    nullif(corr(s_rank, r_rank), 'NaN') AS spearman_ret
FROM ranked
GROUP BY asset
