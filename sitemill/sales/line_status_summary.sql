-- Quantities and prices by return flag and line status.
SELECT l_returnflag, l_linestatus, count(*) AS line_count,
    sum(l_quantity) FILTER (isfinite(l_quantity)) AS quantity_sum,
    sum(price) AS price_sum, min(price) AS price_min, max(price) AS price_max, avg(price) AS price_mean
FROM (SELECT *, if(isfinite(l_extendedprice), l_extendedprice, NULL) AS price FROM lineitem)
GROUP BY ALL
