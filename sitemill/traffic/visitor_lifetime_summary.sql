-- The curve is stated for every single day, so that its areas are plain sums.
WITH visitors AS (
    SELECT first(site_id ORDER BY ts, request_id) AS site_id, min(ts)::DATE AS first_day,
        max(ts)::DATE AS last_day, (SELECT max(ts)::DATE - 7 FROM edge_requests) AS cutoff
    FROM edge_requests
    WHERE visitor_id IS NOT NULL
    GROUP BY visitor_id
), lives AS (
    SELECT category, least(last_day, cutoff) - first_day AS days, last_day <= cutoff AS has_left
    FROM visitors LEFT JOIN sites USING (site_id)
    WHERE first_day <= cutoff
), risks AS (
    SELECT category, day, count(*) FILTER (days >= day) AS n, count(*) FILTER (days = day AND has_left) AS d
    FROM lives, (SELECT unnest(range(greatest(max(days) + 1, 14))) AS day FROM lives)
    GROUP BY ALL
), curves AS (
    SELECT *, product(1 - d / greatest(n, 1)) OVER so_far AS s, if(n > d, d / n / (n - d), 0) AS doubt,
        1.959963984540054 * sqrt(sum(if(n > d, d / n / (n - d), 0)) OVER so_far) AS margin
    FROM risks
    WINDOW so_far AS (PARTITION BY category ORDER BY day)
), areas AS (
    SELECT *, sum(if(day < 14, s, 0)) OVER (PARTITION BY category ORDER BY day DESC) AS ahead FROM curves
)
SELECT category, max(n) AS visitors, sum(d) AS departed,
    min(day::INT) FILTER (s <= 0.5 + 1e-12) AS median_days,
    min(day::INT) FILTER (s * exp(-margin) <= 0.5 + 1e-12) AS median_low,
    min(day::INT) FILTER (s * exp(margin) <= 0.5 + 1e-12) AS median_high,
    max(ahead) AS mean_days, sqrt(sum(ahead * ahead * doubt)) AS mean_error
FROM areas
GROUP BY category
