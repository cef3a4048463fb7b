-- Each customer's three highest-priced orders.
SELECT o_custkey,
    (row_number() OVER (PARTITION BY o_custkey ORDER BY o_totalprice DESC, o_orderkey))::INT AS place,
    o_orderkey, o_totalprice
FROM orders
WHERE o_custkey IS NOT NULL AND isfinite(o_totalprice)
QUALIFY place <= 3
