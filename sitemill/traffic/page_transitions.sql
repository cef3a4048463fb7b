-- Moves from one page of a site to the next.
WITH views AS (
    SELECT DISTINCT *, string_split(uri, '?')[1] AS page FROM edge_requests
    WHERE visitor_id IS NOT NULL AND http_method = 'GET' AND http_status IN (200, 304)
        AND uri NOT LIKE '/static/%'
), steps AS (
    SELECT site_id, page AS from_page, lead(page) OVER visit AS to_page
    FROM views
    WINDOW visit AS (PARTITION BY visitor_id, site_id ORDER BY ts, request_id)
    QUALIFY lead(ts) OVER visit <= ts + INTERVAL 30 MINUTES
)
SELECT *, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY site_id, from_page) AS probability
FROM steps
GROUP BY site_id, from_page, to_page
