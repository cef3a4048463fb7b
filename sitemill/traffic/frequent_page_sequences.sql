-- Each frequent sequence is extended by every page that follows it in a visit.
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
)
SELECT site_id, page_sequence, len(page_sequence)::INT AS sequence_length, count(*) AS visits,
    count(DISTINCT visitor_id) AS visitors
FROM projected
WHERE len(page_sequence) > 0
GROUP BY site_id, page_sequence
