-- The start of a visit at which most visits of its site were open.
WITH requests AS (SELECT DISTINCT * FROM edge_requests), paused AS (
    SELECT *, ts > lag(ts) OVER in_time + INTERVAL 30 MINUTES AS after_pause
    FROM requests WHERE visitor_id IS NOT NULL
    WINDOW in_time AS (PARTITION BY site_id, visitor_id ORDER BY ts, request_id)
), numbered AS (
    SELECT *, (1 + count(*) FILTER (after_pause) OVER in_time)::INT AS session_no
    FROM paused
    WINDOW in_time AS (PARTITION BY site_id, visitor_id ORDER BY ts, request_id)
), visits AS (
    SELECT site_id, min(ts) AS started_at, max(ts) AS ended_at
    FROM numbered GROUP BY site_id, visitor_id, session_no
)
SELECT site_id, count(*) AS peak_visits, peak_at
FROM (SELECT DISTINCT site_id, started_at AS peak_at FROM visits) JOIN visits USING (site_id)
WHERE peak_at BETWEEN started_at AND ended_at
GROUP BY site_id, peak_at
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY count(*) DESC, peak_at) = 1
