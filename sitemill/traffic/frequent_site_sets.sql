-- Frequent sets of sites, grown one site at a time with the list of their visitors.
WITH RECURSIVE audiences AS (
    SELECT site_id, list(DISTINCT visitor_id) AS audience,
        (SELECT count(DISTINCT visitor_id) FROM edge_requests) AS baskets
    FROM edge_requests WHERE visitor_id IS NOT NULL GROUP BY site_id
), frequent AS (
    SELECT [site_id] AS site_ids, audience AS holders, baskets FROM audiences
    WHERE len(audience) >= greatest(5, baskets / 200)
    UNION ALL
    SELECT list_append(site_ids, site_id), list_intersect(holders, audience), frequent.baskets
    FROM frequent JOIN audiences ON site_id > site_ids[-1]
    WHERE len(list_intersect(holders, audience)) >= greatest(5, frequent.baskets / 200)
)
SELECT site_ids, len(site_ids)::INT AS set_size, len(holders) AS visitors, len(holders) / baskets AS support
FROM frequent
