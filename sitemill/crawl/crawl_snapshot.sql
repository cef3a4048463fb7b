-- The last fetch of each URL, with its numbers of fetches and changes.
WITH latest AS (
    SELECT * FROM crawl_fetches
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
), changes AS (
    SELECT url FROM crawl_fetches WHERE http_status = 200 AND html IS NOT NULL
    QUALIFY html <> lag(html) OVER (PARTITION BY url ORDER BY fetched_at, fetch_id)
)
SELECT url, fetch_id, fetched_at, http_status, redirect_to, html,
    (SELECT count(*) FROM crawl_fetches WHERE url = latest.url) AS fetch_count,
    (SELECT count(*) FROM changes WHERE url = latest.url) AS change_count
FROM latest
