-- The share of each week's new visitors who are active in later weeks.
WITH cohorts AS (
    SELECT visitor_id, date_trunc('week', min(ts))::DATE AS cohort_week,
        count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM edge_requests WHERE visitor_id IS NOT NULL GROUP BY visitor_id
)
SELECT cohort_week, ((ts::DATE - cohort_week) // 7)::INT AS weeks_later,
    count(DISTINCT visitor_id) AS visitors, cohort_size, visitors / cohort_size AS retention
FROM edge_requests JOIN cohorts USING (visitor_id)
GROUP BY cohort_week, weeks_later, cohort_size
