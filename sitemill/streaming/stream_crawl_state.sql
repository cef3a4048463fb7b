-- Each URL's last fetch, last success and failures since.
WITH backwards AS (
    SELECT *, http_status BETWEEN 200 AND 399 AS has_succeeded,
        row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) - 1 AS later_fetches
    FROM crawl_fetches
)
SELECT url, max(fetched_at) AS last_fetched_at, max(http_status) FILTER (later_fetches = 0) AS last_status,
    max(fetched_at) FILTER (has_succeeded) AS last_success_at,
    coalesce(min(later_fetches) FILTER (has_succeeded), count(*)) AS failure_streak
FROM backwards
GROUP BY url
