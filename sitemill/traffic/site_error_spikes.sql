-- Each site's daily error rate against that of the seven days before.
WITH days AS (
    SELECT site_id, ts::DATE AS request_day, count(*) AS requests,
        count(*) FILTER (http_status BETWEEN 500 AND 599) AS server_errors
    FROM (SELECT DISTINCT * FROM edge_requests) GROUP BY ALL
), compared AS (
    SELECT today.*, coalesce(sum(earlier.requests), 0)::BIGINT AS baseline_requests,
        coalesce(sum(earlier.server_errors), 0)::BIGINT AS baseline_errors
    FROM days today LEFT JOIN days earlier
        ON today.site_id = earlier.site_id AND today.request_day - earlier.request_day BETWEEN 1 AND 7
    GROUP BY ALL
)
SELECT *, server_errors >= 5 AND baseline_requests > 0
    AND server_errors * baseline_requests > 3 * baseline_errors * requests AS is_spike
FROM compared
