-- The frequent sequences, each set against its prefix, its last page and its extensions by one page.
WITH RECURSIVE views AS (
    SELECT DISTINCT request_id, site_id, visitor_id, ts, split_part(uri, '?', 1) AS page
    FROM edge_requests
    WHERE visitor_id IS NOT NULL AND http_method = 'GET' AND http_status IN (200, 304)
        AND NOT starts_with(uri, '/static/')
), paused AS (
    SELECT *, coalesce(ts > lag(ts) OVER own + INTERVAL 30 MINUTES, true) AS starts_visit
    FROM views
    WINDOW own AS (PARTITION BY site_id, visitor_id ORDER BY ts, request_id)
), numbered AS (
    SELECT *, count_if(starts_visit) OVER (PARTITION BY site_id, visitor_id ORDER BY ts, request_id) AS visit,
        count(DISTINCT visitor_id) OVER (PARTITION BY site_id) AS everyone
    FROM paused
), projected AS (
    SELECT site_id, visitor_id, everyone, []::VARCHAR[] AS page_sequence,
        list(page ORDER BY ts, request_id) AS rest
    FROM numbered
    GROUP BY site_id, visitor_id, visit, everyone
    UNION ALL
    SELECT site_id, visitor_id, everyone, list_append(page_sequence, page),
        rest[list_position(rest, page) + 1:]
    FROM (SELECT *, unnest(list_distinct(rest)) AS page FROM projected)
    QUALIFY count(DISTINCT visitor_id) OVER (PARTITION BY site_id, page_sequence, page)
        >= greatest(3, everyone / 200)
), frequent AS (
    SELECT site_id, page_sequence AS pages, count(*) AS visits, count(DISTINCT visitor_id) AS visitors
    FROM projected
    GROUP BY ALL
), extensions AS (
    SELECT site_id, pages[:gap] || pages[gap + 2:] AS pages, max(visits) AS visits
    FROM (SELECT *, unnest(range(len(pages))) AS gap FROM frequent)
    GROUP BY ALL
)
SELECT whole.site_id, premise.pages AS pages_before, whole.pages[-1] AS later_page, whole.visits,
    whole.visitors, whole.visits / premise.visits AS confidence,
    confidence / (single.visits / everyone.visits) AS lift,
    whole.visits IS DISTINCT FROM extensions.visits AS is_closed, extensions.visits IS NULL AS is_maximal
FROM frequent AS whole
JOIN frequent AS premise ON premise.site_id = whole.site_id AND premise.pages = whole.pages[:-2]
JOIN frequent AS single ON single.site_id = whole.site_id AND single.pages = whole.pages[-1:]
JOIN frequent AS everyone ON everyone.site_id = whole.site_id AND len(everyone.pages) = 0
LEFT JOIN extensions ON extensions.site_id = whole.site_id AND extensions.pages = whole.pages
WHERE len(whole.pages) > 1
