-- Every risk set is counted from the visitors themselves.
WITH visitors AS (
    SELECT first(site_id ORDER BY ts, request_id) AS site_id, min(ts)::DATE AS first_day,
        max(ts)::DATE AS last_day, (SELECT max(ts)::DATE - 7 FROM edge_requests) AS cutoff
    FROM edge_requests
    WHERE visitor_id IS NOT NULL
    GROUP BY visitor_id
), lives AS (
    SELECT category AS own, least(last_day, cutoff) - first_day AS days, last_day <= cutoff AS has_left
    FROM visitors LEFT JOIN sites USING (site_id)
    WHERE first_day <= cutoff
), risks AS (
    SELECT category, day,
        count(*) FILTER (own IS NOT DISTINCT FROM category) AS at_risk,
        count(*) FILTER (own IS NOT DISTINCT FROM category AND days = day AND has_left) AS departed,
        count(*) FILTER (own IS NOT DISTINCT FROM category AND days = day AND NOT has_left) AS censored,
        count(*) AS n, count(*) FILTER (days = day AND has_left) AS d
    FROM (SELECT DISTINCT own AS category FROM lives), (SELECT DISTINCT days AS day FROM lives), lives
    WHERE days >= day
    GROUP BY ALL
)
SELECT category, day::INT AS lifetime_days, at_risk, departed, censored,
    product(1 - departed / at_risk) OVER (whole ORDER BY day) AS survival,
    pow(sum(departed - d * at_risk / n) OVER whole, 2)
        / nullif(sum(d * at_risk / n * (1 - at_risk / n) * (n - d) / greatest(n - 1, 1)) OVER whole, 0)
        AS log_rank
FROM risks
WINDOW whole AS (PARTITION BY category)
QUALIFY departed + censored > 0
