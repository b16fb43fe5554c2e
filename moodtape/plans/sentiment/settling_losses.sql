WITH fetches AS (
    SELECT id, epoch_us(created_utc) AS made, epoch_us(fetched_at) - made AS age,
        [coalesce(title, '') || ' ' || coalesce(selftext, ''), subreddit] AS content
    FROM posts WHERE age >= 0
), waits AS (
    SELECT DISTINCT greatest((age + 86399999999) // 86400000000, 1)::INT AS settle_days FROM fetches
), counted AS (
    SELECT settle_days, count(*) FILTER (age > settle_days * 86400000000) AS n_late,
        max_by(content, age) FILTER (age <= settle_days * 86400000000) AS known,
        max_by(content, age) AS latest
    FROM waits, fetches GROUP BY settle_days, id, made
)
SELECT settle_days, sum(n_late)::BIGINT AS n_late_fetches, count(*) - count(known) AS n_missing,
    count(*) FILTER (known <> latest) AS n_outdated,
    count(*) FILTER (known = latest) / count(*) AS share_right
FROM counted GROUP BY settle_days
