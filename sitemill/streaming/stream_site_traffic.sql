-- Requests per site and ten minutes, with the late ones apart.
WITH requests AS (SELECT DISTINCT *, logged_at > ts + INTERVAL 1 HOUR AS is_late FROM edge_requests)
SELECT site_id, time_bucket(INTERVAL 10 MINUTES, ts) AS window_start,
    count(*) FILTER (NOT is_late) AS requests,
    count(*) FILTER (NOT is_late AND http_status BETWEEN 500 AND 599) AS server_errors,
    coalesce(sum(bytes_sent) FILTER (NOT is_late), 0)::BIGINT AS bytes_total,
    count(*) FILTER (is_late) AS late_requests
FROM requests
GROUP BY ALL
