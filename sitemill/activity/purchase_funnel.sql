-- Users per day who view, then click, then purchase.
WITH days AS (
    SELECT ts::DATE AS event_day, user_id, min(ts) FILTER (event_type = 'view') AS viewed,
        list(ts) FILTER (event_type = 'click') AS clicks,
        list(ts) FILTER (event_type = 'purchase') AS purchases
    FROM events WHERE user_id IS NOT NULL GROUP BY ALL
), went_on AS (
    SELECT *, list_min([ts FOR ts IN clicks IF ts > viewed]) AS clicked FROM days WHERE viewed IS NOT NULL
), finished AS (
    SELECT *, list_min([ts FOR ts IN purchases IF ts > clicked]) AS bought FROM went_on
)
SELECT event_day, count(*) AS viewers, count(clicked) AS clickers, count(bought) AS buyers,
    avg(epoch_us(bought) - epoch_us(viewed)) / 1e6 AS mean_seconds
FROM finished
GROUP BY event_day
