-- What each day and site loses to erasure, and what remains.
WITH requests AS (
    SELECT DISTINCT *, (visitor_id IN (SELECT visitor_id FROM erasure_requests)) IS NOT TRUE AS stays
    FROM edge_requests
)
SELECT ts::DATE AS request_day, site_id, count(*) FILTER (NOT stays) AS erased_requests,
    count(*) FILTER (stays) AS archived_rows, count(*) FILTER (stays) AS requests,
    coalesce(sum(bytes_sent) FILTER (stays), 0)::BIGINT AS bytes_total,
    count(DISTINCT visitor_id) FILTER (stays) AS visitors,
    bool_or(bool_or(NOT stays)) OVER (PARTITION BY ts::DATE) AS day_rewritten
FROM requests
GROUP BY ts::DATE, site_id
