-- uses: feed_lines
SELECT make_timestamp(epoch_us(fetched_at))::DATE AS fetch_date, status, count(*) AS n_lines,
    min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM feed_lines
GROUP BY ALL
