-- The typed members of each distinct beacon.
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
), timings AS (
    SELECT beacon_id, if(t.type IN ('BIGINT', 'UBIGINT'), try_cast(t.value AS BIGINT), NULL) AS load_ms
    FROM members, json_each(members.value) AS t
    WHERE members.key = 'timing' AND t.key = 'load_ms'
    QUALIFY row_number() OVER (PARTITION BY beacon_id ORDER BY t.id DESC) = 1
), typed AS (
    SELECT beacon_id,
        any_value(value ->> '$') FILTER (key = 'kind' AND type = 'VARCHAR') AS kind,
        any_value(value ->> '$') FILTER (key = 'page' AND type = 'VARCHAR') AS page,
        any_value([tag ->> '$' FOR tag IN json_extract(value, '$[*]') IF json_type(tag) = 'VARCHAR'])
            FILTER (key = 'tags' AND type = 'ARRAY') AS tags
    FROM members GROUP BY beacon_id
)
SELECT beacon_id, received_at, site_id, visitor_id, is_valid, kind, page, load_ms, tags
FROM checked LEFT JOIN typed USING (beacon_id) LEFT JOIN timings USING (beacon_id)
