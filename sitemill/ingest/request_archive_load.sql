-- What the archive holds for each day and site.
WITH requests AS (SELECT DISTINCT * FROM edge_requests)
SELECT ts::DATE AS request_day, site_id, count(*) AS row_count, min(ts) AS first_ts, max(ts) AS last_ts,
    coalesce(sum(bytes_sent), 0)::BIGINT AS bytes_total,
    count(*) FILTER (logged_at::DATE > ts::DATE) AS late_count
FROM requests
GROUP BY ALL
