-- Requests per site, page and hour.
SELECT site_id, string_split(uri, '?')[1] AS page, date_trunc('hour', ts) AS hour_start,
    count(DISTINCT request_id) AS hits
FROM edge_requests
GROUP BY ALL
