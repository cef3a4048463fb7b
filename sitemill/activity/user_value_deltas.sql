-- Each user's events in order, with changes and a running total.
WITH valued AS (
    SELECT *, if(isfinite(value), value, NULL) AS event_value
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
)
SELECT user_id, row_number() OVER so_far AS seq, event_id, ts, event_value,
    event_value - lag(event_value) OVER so_far AS value_change,
    coalesce(sum(event_value) OVER so_far, 0) AS running_total
FROM valued
WINDOW so_far AS (PARTITION BY user_id ORDER BY ts, event_id, event_value NULLS LAST ROWS UNBOUNDED PRECEDING)
