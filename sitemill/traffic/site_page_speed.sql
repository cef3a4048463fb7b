-- Percentiles of each site's load times.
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
)
SELECT site_id, count(*) AS loads,
    quantile_disc(load_ms, 0.5) AS p50_ms, quantile_disc(load_ms, 0.75) AS p75_ms,
    quantile_disc(load_ms, 0.95) AS p95_ms, avg((load_ms > 2500)::INT) AS slow_share
FROM checked JOIN timings USING (beacon_id)
WHERE load_ms >= 0
GROUP BY site_id
