-- Each site's requests by their source.
WITH requests AS (SELECT DISTINCT * FROM edge_requests), classified AS (
    SELECT site_id, regexp_extract(lower(referrer), '^https?://(?:www\.)?([^/:?#]*)', 1) AS from_host, CASE
        WHEN coalesce(referrer, '') = '' THEN 'direct'
        WHEN from_host = '' THEN 'other'
        WHEN from_host = regexp_replace(lower(host), '^www\.', '') THEN 'internal'
        ELSE 'external'
    END AS source_kind, if(source_kind = 'external', from_host, NULL) AS source_host
    FROM requests LEFT JOIN sites USING (site_id)
)
SELECT site_id, source_kind, source_host, count(*) AS requests,
    count(*) / sum(count(*)) OVER (PARTITION BY site_id) AS site_share
FROM classified
GROUP BY site_id, source_kind, source_host
