-- Distinct users of each day and of the week that ends with it.
WITH days AS (
    SELECT ts::DATE AS event_day, count(*) AS event_count, count(DISTINCT user_id) AS daily_users
    FROM events WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT days.*, count(DISTINCT user_id) AS weekly_users
FROM days JOIN events ON ts::DATE BETWEEN event_day - 6 AND event_day
GROUP BY ALL
