-- Orders by status and priority, with subtotals and a total.
SELECT (grouping(o_orderstatus) + grouping(o_orderpriority))::INT AS total_level,
    o_orderstatus, o_orderpriority, count(*) AS order_count,
    sum(o_totalprice) FILTER (isfinite(o_totalprice)) AS price_sum
FROM orders
GROUP BY ROLLUP (o_orderstatus, o_orderpriority)
HAVING count(*) > 0
