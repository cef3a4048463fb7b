-- Lines with a quantity of at least 45.
SELECT l_orderkey, l_linenumber, l_partkey, l_quantity,
    if(isfinite(l_extendedprice) AND isfinite(l_discount), l_extendedprice * (1 - l_discount), NULL)
        AS net_price
FROM lineitem
WHERE l_quantity >= 45 AND NOT isnan(l_quantity)
