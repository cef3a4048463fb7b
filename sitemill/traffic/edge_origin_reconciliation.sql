-- Trace codes that don't occur exactly once in each log.
WITH edge AS (
    SELECT trace_code, count(DISTINCT request_id) AS n, min(ts) AS edge_ts
    FROM edge_requests WHERE trace_code IS NOT NULL GROUP BY ALL
), origin AS (
    SELECT regexp_extract(raw_line, ' trace=([0-9a-f]{16})$', 1) AS trace_code,
        count(DISTINCT line_id) AS n, min(received_at) AS origin_received_at
    FROM origin_log WHERE trace_code <> '' GROUP BY ALL
)
SELECT trace_code,
    CASE WHEN origin.n IS NULL THEN 'edge_only' WHEN edge.n IS NULL THEN 'origin_only' ELSE 'repeated' END
        AS finding,
    coalesce(edge.n, 0) AS edge_count, coalesce(origin.n, 0) AS origin_count, edge_ts, origin_received_at
FROM edge FULL JOIN origin USING (trace_code)
WHERE edge_count <> 1 OR origin_count <> 1
