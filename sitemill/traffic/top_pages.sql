-- The hundred pages with the most visitors.
WITH pages AS (
    SELECT site_id, string_split(uri, '?')[1] AS page,
        count(DISTINCT visitor_id) AS visitors, count(DISTINCT request_id) AS hits
    FROM edge_requests WHERE http_method = 'GET' AND http_status IN (200, 304) AND uri IS NOT NULL
    GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY visitors DESC, hits DESC, site_id, page))::INT AS place,
    site_id, host, page, visitors, hits
FROM pages LEFT JOIN sites USING (site_id)
QUALIFY place <= 100
