-- The top-level members of the beacons, by name and type.
WITH checked AS (
    -- DuckDB accepts trailing commas, NaN and Infinity, which standard JSON doesn't.
    SELECT DISTINCT *, coalesce(
        json_valid(payload) AND regexp_matches(payload, '^\s*\{') AND NOT regexp_matches(
            regexp_replace(payload, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf'
        ),
        false
    ) AS is_valid
    FROM beacons
), members AS (
    SELECT beacon_id, received_at, m.key, m.value, m.type
    FROM checked, json_each(if(is_valid, payload, '{}')) AS m
    QUALIFY row_number() OVER (PARTITION BY beacon_id, m.key ORDER BY m.id DESC) = 1
)
SELECT key AS member_name,
    CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(type) END AS json_type,
    count(*) AS beacon_count, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM members
GROUP BY ALL
