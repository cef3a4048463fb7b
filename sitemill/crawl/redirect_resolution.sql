-- The end of each chain of redirects, followed one step at a time.
WITH RECURSIVE latest AS (
    SELECT * FROM crawl_fetches
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
), redirects AS (
    SELECT url, redirect_to FROM latest WHERE http_status BETWEEN 300 AND 399 AND redirect_to IS NOT NULL
), walks AS (
    SELECT url, redirect_to AS reached, [url] AS passed FROM redirects
    UNION ALL
    SELECT walks.url, redirect_to, list_append(passed, reached)
    FROM walks JOIN redirects ON redirects.url = reached
    WHERE NOT list_contains(passed, reached)
), ends AS (
    SELECT * FROM walks WHERE reached NOT IN (SELECT url FROM redirects)
)
SELECT redirects.url,
    CASE WHEN reached IS NULL THEN 'loop' WHEN fetch_id IS NULL THEN 'unfetched' ELSE 'fetched' END
        AS outcome,
    reached AS final_url, http_status AS final_status, len(passed)::INT AS hops
FROM redirects LEFT JOIN ends USING (url) LEFT JOIN latest ON latest.url = reached
