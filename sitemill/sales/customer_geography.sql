-- Customers with their nation and region.
SELECT c_custkey, c_name, c_mktsegment, n_name, r_name
FROM customer LEFT JOIN nation ON n_nationkey = c_nationkey LEFT JOIN region ON r_regionkey = n_regionkey
