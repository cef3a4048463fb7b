-- Pairs of parts that at least two orders share.
WITH items AS (
    SELECT l_orderkey AS basket, l_partkey AS part, count(*) OVER (PARTITION BY l_partkey) AS baskets
    FROM lineitem WHERE l_partkey IS NOT NULL GROUP BY l_orderkey, l_partkey
)
SELECT a.part AS part_a, b.part AS part_b, count(*) AS together,
    a.baskets AS baskets_a, b.baskets AS baskets_b,
    count(*) * (SELECT count(DISTINCT basket) FROM items) / (a.baskets * b.baskets) AS lift
FROM items a JOIN items b ON a.basket = b.basket AND a.part < b.part
GROUP BY a.part, b.part, a.baskets, b.baskets
HAVING count(*) >= 2
