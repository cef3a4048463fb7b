-- The typed fields of each distinct log line.
WITH matched AS (
    SELECT DISTINCT line_id, server_name, regexp_extract(
        raw_line,
        '(?s)^([^ "]+) - [^ "]+ \[(\d\d/[A-Z][a-z][a-z]/\d{4}:\d\d:\d\d:[0-5]\d) ([+-]\d\d[0-5]\d)\] '
            || '"([A-Z]+) ([^ "]+) [^ "]+" ([1-5]\d\d) (\d{1,18}|-) '
            || '"((?:[^"\\]|\\.)*)" "((?:[^"\\]|\\.)*)" trace=([0-9a-f]{16}|-)$',
        ['ip', 'clock', 'zone', 'method', 'uri', 'status', 'bytes', 'referrer', 'agent', 'code']
    ) AS found
    FROM origin_log
), timed AS (
    SELECT *, try_cast(found.zone AS INT) AS shift,
        try_strptime(found.clock, '%d/%b/%Y:%H:%M:%S') AS local_ts,
        if(abs(shift) <= 1800 AND year(local_ts) > 0, local_ts, NULL)
            - to_minutes(shift // 100 * 60 + shift % 100) AS ts,
        if(ts IS NULL, NULL, found) AS line
    FROM matched
)
SELECT line_id, server_name, ts IS NOT NULL AS is_valid, ts,
    nullif(line.ip, '-') AS client_ip, line.method AS http_method, nullif(line.uri, '-') AS uri,
    line.status::INT AS http_status, nullif(line.bytes, '-')::BIGINT AS bytes_sent,
    nullif(line.referrer, '-') AS referrer, nullif(line.agent, '-') AS user_agent,
    nullif(line.code, '-') AS trace_code
FROM timed
