-- The integer property k by event type.
WITH parsed AS (
    SELECT event_type, if(json_valid(props) AND regexp_matches(props, '^\s*\{'), props, NULL) AS body,
        if(json_type(body, '$.k') IN ('BIGINT', 'UBIGINT'), try_cast(body ->> '$.k' AS BIGINT), NULL) AS k
    FROM events
)
SELECT event_type, count(*) AS events, count(*) - count(body) AS unreadable, count(k) AS with_value,
    min(k) AS min_value, max(k) AS max_value, avg(k) AS mean_value
FROM parsed
GROUP BY event_type
