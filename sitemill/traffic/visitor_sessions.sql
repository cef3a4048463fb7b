-- Each visitor's requests, cut at pauses of more than 30 minutes.
WITH requests AS (SELECT DISTINCT * FROM edge_requests), paused AS (
    SELECT *, ts > lag(ts) OVER in_time + INTERVAL 30 MINUTES AS after_pause
    FROM requests WHERE visitor_id IS NOT NULL
    WINDOW in_time AS (PARTITION BY visitor_id ORDER BY ts, request_id)
), numbered AS (
    SELECT *, (1 + count(*) FILTER (after_pause) OVER in_time)::INT AS session_no
    FROM paused
    WINDOW in_time AS (PARTITION BY visitor_id ORDER BY ts, request_id)
)
SELECT visitor_id, session_no, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS requests,
    count(DISTINCT site_id) AS site_count,
    first(uri ORDER BY ts, request_id) AS entry_uri, last(uri ORDER BY ts, request_id) AS exit_uri
FROM numbered
GROUP BY visitor_id, session_no
