-- Each signup joined to all its touches.
WITH messages AS (
    -- DuckDB accepts trailing commas, NaN and Infinity, which standard JSON doesn't.
    SELECT DISTINCT *, json_valid(payload) AND regexp_matches(payload, '^\s*\{') AND NOT regexp_matches(
        regexp_replace(payload, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf'
    ) AS is_valid
    FROM beacons
), signups AS (
    SELECT beacon_id, site_id, visitor_id, received_at
    FROM messages, json_each(if(is_valid, payload, '{}')) AS m
    WHERE m.key = 'kind'
    QUALIFY row_number() OVER (PARTITION BY beacon_id ORDER BY m.id DESC) = 1 AND m.value = '"signup"'
), touches AS (
    SELECT DISTINCT request_id, visitor_id, ts,
        regexp_extract(lower(referrer), '^https?://(?:www\.)?([^/:?#]*)', 1) AS source_host
    FROM edge_requests
    WHERE source_host <> '' AND source_host NOT IN (SELECT regexp_replace(lower(host), '^www\.', '') FROM sites)
), credited AS (
    SELECT site_id, source_host, count(*) OVER (PARTITION BY beacon_id) AS n,
        row_number() OVER (PARTITION BY beacon_id ORDER BY ts, request_id) AS place
    FROM signups LEFT JOIN touches
        ON touches.visitor_id = signups.visitor_id AND ts BETWEEN received_at - INTERVAL 7 DAYS AND received_at
)
SELECT site_id, source_host, count(*) FILTER (place = 1) AS first_touch,
    count(*) FILTER (place = n) AS last_touch, sum(1 / n) AS shared_credit
FROM credited
GROUP BY site_id, source_host
