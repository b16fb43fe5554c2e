-- uses: scored_mentions
SELECT asset, clock::DATE + (hour(clock) >= 16)::INT AS session_date, count(*) AS n_posts,
    sum(units) / (10000 * count(*)) AS avg_sentiment
FROM (
    SELECT *, timezone('America/New_York', timezone('UTC', created)) AS clock FROM scored_mentions
)
GROUP BY ALL
