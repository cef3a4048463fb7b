-- Whether each order has a line.
SELECT o_orderkey, o_custkey, o_orderstatus, o_orderkey IN (SELECT l_orderkey FROM lineitem) AS has_lines
FROM orders
