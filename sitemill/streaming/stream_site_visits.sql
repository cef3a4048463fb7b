-- Each visitor's requests to a site, cut at pauses of more than 30 minutes.
WITH requests AS (SELECT DISTINCT * FROM edge_requests), paused AS (
    SELECT *, ts > lag(ts) OVER in_time + INTERVAL 30 MINUTES AS after_pause
    FROM requests WHERE visitor_id IS NOT NULL
    WINDOW in_time AS (PARTITION BY site_id, visitor_id ORDER BY ts, request_id)
), numbered AS (
    SELECT *, (1 + count(*) FILTER (after_pause) OVER in_time)::INT AS session_no
    FROM paused
    WINDOW in_time AS (PARTITION BY site_id, visitor_id ORDER BY ts, request_id)
)
SELECT site_id, visitor_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS requests,
    coalesce(sum(bytes_sent), 0)::BIGINT AS bytes_total
FROM numbered
GROUP BY site_id, visitor_id, session_no
