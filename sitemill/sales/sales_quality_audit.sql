-- How many rows each rule checks and how many break it.
WITH checked_orders AS (
    SELECT o_custkey IN (SELECT c_custkey FROM customer) AS order_customer,
        isfinite(o_totalprice) AND o_totalprice > 0 AS order_price
    FROM orders
), checked_lines AS (
    SELECT l_linenumber IS NOT NULL AND count(*) OVER (PARTITION BY l_orderkey, l_linenumber) = 1 AS line_key,
        o_orderkey IS NOT NULL AS line_order,
        l_partkey IN (SELECT p_partkey FROM part) AS line_part,
        l_suppkey IN (SELECT s_suppkey FROM supplier) AS line_supplier,
        isfinite(l_quantity) AND l_quantity > 0 AND isfinite(l_extendedprice) AND l_extendedprice > 0
            AND l_discount BETWEEN 0 AND 1 AS line_amounts,
        l_shipdate >= o_orderdate AS line_date
    FROM lineitem LEFT JOIN orders ON o_orderkey = l_orderkey
), counted AS (
    SELECT unnest(['order_customer', 'order_price', 'order_all']) AS rule_name, count(*) AS checked_rows,
        unnest([count_if(order_customer), count_if(order_price), count_if(order_customer AND order_price)]) AS kept
    FROM checked_orders
    UNION ALL
    SELECT unnest(['line_key', 'line_order', 'line_part', 'line_supplier', 'line_amounts', 'line_date', 'line_all']),
        count(*),
        unnest([
            count_if(line_key), count_if(line_order), count_if(line_part), count_if(line_supplier),
            count_if(line_amounts), count_if(line_date),
            count_if(line_key AND line_order AND line_part AND line_supplier AND line_amounts AND line_date)
        ])
    FROM checked_lines
)
SELECT rule_name, checked_rows, (checked_rows - coalesce(kept, 0))::BIGINT AS failed_rows FROM counted
