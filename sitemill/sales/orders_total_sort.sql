-- Each order's place by price.
SELECT o_orderkey, o_custkey, o_totalprice,
    row_number() OVER (ORDER BY o_totalprice NULLS LAST, o_orderkey) AS sort_position
FROM orders
