"""Frequent itemset mining for sites with overlapping audiences."""

from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, count, size, sort_array

from sitemill.plans.sizing import estimate_task_count
from sitemill.plans.workspace import Checkpoint
from sitemill.sources.tables import read_table


def mine_site_sets(
    requests: DataFrame, min_visitors: int = 5, one_in: int = 200
) -> DataFrame:
    """Return site sets of any size shared by at least `min_visitors` and 1 / `one_in` of all visitors.

    Each visitor's basket contains the distinct sites they requested. FP-growth merges baskets
    into prefix trees before the shuffle and never enumerates the subsets of a basket.
    """
    visitor_sites = (
        requests.filter(col("visitor_id").isNotNull())
        .select("visitor_id", "site_id")
        .distinct()
    )
    checkpoint = Checkpoint()
    baskets = checkpoint.save(
        visitor_sites.groupBy("visitor_id")
        .agg(collect_list("site_id").alias("items"))
        .select("items"),
        baskets=count("*"),
    )
    basket_count = checkpoint.metrics["baskets"]
    min_count = max(min_visitors, ceil(basket_count / one_in))
    # Spark rounds minSupport * basket_count up. Subtract 0.5 so float error cannot raise the threshold.
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / max(basket_count, min_count),
        numPartitions=estimate_task_count(baskets),
    )
    itemsets = fp_growth.fit(baskets).freqItemsets.filter(col("freq") >= min_count)
    return itemsets.select(
        sort_array("items").alias("site_ids"),
        size("items").alias("set_size"),
        col("freq").alias("visitors"),
        (col("freq") / basket_count).alias("support"),
    )


def frequent_site_sets(
    spark: SparkSession, data_dir: str, *, min_visitors: int = 5, one_in: int = 200
) -> DataFrame:
    """Find all sets of sites that many visitors have in common."""
    return mine_site_sets(
        read_table(spark, data_dir, "edge_requests"), min_visitors, one_in
    )
