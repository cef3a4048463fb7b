-- Orders with their lines, if any.
SELECT o_orderkey, o_custkey, o_orderdate, l_orderkey IS NOT NULL AS has_line,
    l_linenumber, l_partkey, l_quantity, l_extendedprice
FROM orders LEFT JOIN lineitem ON l_orderkey = o_orderkey
