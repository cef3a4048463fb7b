-- The daily report, computed from all requests at once.
WITH requests AS (SELECT DISTINCT * FROM edge_requests)
SELECT ts::DATE AS request_day, site_id, count(*) AS requests, count(DISTINCT visitor_id) AS visitors,
    count(*) FILTER (http_status BETWEEN 500 AND 599) AS server_errors,
    coalesce(sum(bytes_sent), 0)::BIGINT AS bytes_total, avg(latency_ms) AS mean_latency_ms
FROM requests
GROUP BY ALL
