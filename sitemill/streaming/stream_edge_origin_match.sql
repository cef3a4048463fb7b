-- Forwarded requests with the origin lines of the ten minutes after.
WITH requests AS (SELECT DISTINCT * FROM edge_requests), lines AS (
    SELECT DISTINCT *, nullif(regexp_extract(raw_line, ' trace=([0-9a-f]{16})$', 1), '') AS code
    FROM origin_log
)
SELECT request_id, line_id, site_id, ts, server_name, epoch_us(received_at) - epoch_us(ts) AS delay_us
FROM requests LEFT JOIN lines ON code = trace_code AND received_at BETWEEN ts AND ts + INTERVAL 10 MINUTES
WHERE trace_code IS NOT NULL
