-- Net revenue by nation and year.
WITH totals AS (
    SELECT r_name, n_name, year(o_orderdate)::INT AS order_year,
        sum(l_extendedprice * (1 - l_discount)) AS revenue, count(DISTINCT o_orderkey) AS order_count
    FROM lineitem
    JOIN orders ON o_orderkey = l_orderkey
    LEFT JOIN customer ON c_custkey = o_custkey
    LEFT JOIN (nation JOIN region ON r_regionkey = n_regionkey) ON n_nationkey = c_nationkey
    WHERE o_orderdate IS NOT NULL AND isfinite(l_extendedprice) AND isfinite(l_discount)
    GROUP BY ALL
)
SELECT totals.*,
    totals.revenue / nullif(sum(totals.revenue) OVER (PARTITION BY totals.r_name, totals.order_year), 0)
        AS region_share,
    earlier.revenue AS previous_revenue
FROM totals LEFT JOIN totals earlier
    ON earlier.r_name IS NOT DISTINCT FROM totals.r_name
    AND earlier.n_name IS NOT DISTINCT FROM totals.n_name
    AND earlier.order_year = totals.order_year - 1
