-- The requests that one prefix length doesn't release are grouped again at the next.
WITH RECURSIVE requests AS (
    SELECT DISTINCT request_id, ts::DATE AS request_day, site_id, visitor_id,
        IF(regexp_full_match(client_ip, '[0-9]{1,3}(\.[0-9]{1,3}){3}'), split(client_ip, '.'), NULL)::INT[]
            AS octets
    FROM edge_requests
), networks AS (
    SELECT request_id, bits,
        array_to_string(list_resize(octets[:bits // 8], 4, 0), '.') || '/' || bits AS name
    FROM requests, unnest([24, 16, 8]) AS lengths(bits)
    WHERE list_max(octets) <= 255
    UNION ALL
    SELECT request_id, 0, '0.0.0.0/0' FROM requests
), tried AS (
    SELECT request_id, 32 AS length, NULL::VARCHAR AS network, 0::BIGINT AS group_visitors FROM requests
    UNION ALL
    SELECT tried.request_id, length - 8, name,
        IF(name IS NULL, 0, count(DISTINCT visitor_id) OVER (PARTITION BY request_day, site_id, name))
    FROM tried
    JOIN requests USING (request_id)
    LEFT JOIN networks ON networks.request_id = tried.request_id AND bits = length - 8
    WHERE group_visitors < 5 AND length > 0
)
SELECT request_id, request_day, site_id, network IS NOT NULL AS is_released, network, group_visitors
FROM requests LEFT JOIN (FROM tried WHERE group_visitors >= 5) USING (request_id)
