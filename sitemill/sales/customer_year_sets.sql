-- Set operations on the customers of 1995 and 1996.
WITH a AS (SELECT o_custkey FROM orders WHERE o_custkey IS NOT NULL AND year(o_orderdate) = 1995),
    b AS (SELECT o_custkey FROM orders WHERE o_custkey IS NOT NULL AND year(o_orderdate) = 1996)
SELECT 'union' AS set_name, * FROM (FROM a UNION FROM b)
UNION ALL
SELECT 'intersection', * FROM (FROM a INTERSECT FROM b)
UNION ALL
SELECT 'difference', * FROM (FROM a EXCEPT FROM b)
