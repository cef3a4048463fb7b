-- Visits by the page that they begin on.
WITH views AS (
    SELECT DISTINCT *, string_split(uri, '?')[1] AS page FROM edge_requests
    WHERE visitor_id IS NOT NULL AND http_method = 'GET' AND http_status IN (200, 304)
        AND uri NOT LIKE '/static/%'
), paused AS (
    SELECT *, ts > lag(ts) OVER in_time + INTERVAL 30 MINUTES AS after_pause
    FROM views
    WINDOW in_time AS (PARTITION BY site_id, visitor_id ORDER BY ts, request_id)
), numbered AS (
    SELECT *, (1 + count(*) FILTER (after_pause) OVER in_time)::INT AS session_no
    FROM paused
    WINDOW in_time AS (PARTITION BY site_id, visitor_id ORDER BY ts, request_id)
), visits AS (
    SELECT site_id, first(page ORDER BY ts, request_id) AS page, count(*) AS seen,
        epoch(max(ts) - min(ts)) AS duration
    FROM numbered GROUP BY site_id, visitor_id, session_no
)
SELECT site_id, page, count(*) AS visits, avg((seen = 1)::INT) AS bounce_rate, avg(seen) AS mean_views,
    avg(duration) AS mean_seconds
FROM visits
GROUP BY site_id, page
