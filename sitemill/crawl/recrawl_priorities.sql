-- Each page's estimated rate of change and chance of being stale.
WITH history AS (
    SELECT *, html <> lag(html) OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) AS has_changed
    FROM crawl_fetches WHERE http_status = 200 AND html IS NOT NULL
), pages AS (
    SELECT url, count(*) - 1 AS revisits, count(*) FILTER (has_changed) AS changes,
        max(fetched_at) AS last_seen,
        -ln((revisits - changes + 0.5) / (revisits + 0.5))
            / (epoch(last_seen - min(fetched_at)) / 86400 / revisits) AS changes_per_day
    FROM history GROUP BY url HAVING min(fetched_at) < last_seen
)
SELECT *,
    1 - exp(-changes_per_day * epoch((SELECT max(fetched_at) FROM crawl_fetches) - last_seen) / 86400)
        AS stale_chance
FROM pages
