"""Market basket analysis of parts that are ordered together.

Pair generation is quadratic in basket size, so it must be avoided for very large baskets.
A reported pair occurs in at least two baskets, one of which is not the largest basket of
either part. Each part is therefore excluded from its largest big basket during candidate
generation, and that basket is probed afterwards for the candidates found elsewhere. The counts
remain exact. The largest basket generates no pairs, and every other big basket only generates
pairs of the parts that it shares with larger ones.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    lit,
    max_by,
    sort_array,
    struct,
)

from sitemill.operators.joins import lookup_join, with_match_flag
from sitemill.operators.pairs import tiled_self_join
from sitemill.plans.workspace import Checkpoint, materialize
from sitemill.sources.tables import read_table

_PAIR_KEYS = ["part_a", "part_b"]


def count_part_pairs(
    lines: DataFrame, min_together: int = 2, big_basket: int = 64
) -> DataFrame:
    """Return the part pairs that co-occur in at least `min_together` orders, with their lift.

    Baskets with more than `big_basket` parts are treated as big. This only affects performance.
    """
    if min_together < 2:
        raise ValueError("min_together must be at least 2")
    items = materialize(
        lines.selectExpr("l_orderkey AS basket", "l_partkey AS part")
        .dropna()
        .distinct()
    )
    checkpoint = Checkpoint()
    sizes = items.groupBy("basket").agg(count("*").alias("size"))
    sizes = checkpoint.save(
        sizes, baskets=count("*"), big=count_if(col("size") > big_basket)
    )
    # If there are no big baskets, limit(0) lets the optimizer prune the branches that handle them.
    big_baskets = (
        sizes.filter(col("size") > big_basket)
        if checkpoint.metrics["big"]
        else sizes.limit(0)
    )
    big_basket_items = lookup_join(items, big_baskets, "basket")
    if checkpoint.metrics["big"]:
        big_basket_items = materialize(big_basket_items)
    skipped = big_basket_items.groupBy("part").agg(
        max_by("basket", struct("size", "basket")).alias("skipped")
    )

    flagged_items = lookup_join(items, skipped, "part", "left")
    small_basket_pairs = _count_small_basket_pairs(
        lookup_join(flagged_items, big_baskets, "basket", "left_anti")
    )
    shared_items = (
        lookup_join(big_basket_items, skipped, "part")
        .filter("basket != skipped")
        .select("basket", "part")
    )
    big_basket_pairs = tiled_self_join(
        shared_items, "basket", "part", tile_size=4 * big_basket
    )
    candidates = (
        small_basket_pairs.union(big_basket_pairs.select(*_PAIR_KEYS, lit(2)))
        .groupBy(*_PAIR_KEYS, "unprobed")
        .agg(count("*").alias("listed"))
        .filter(col("listed") + col("unprobed") >= min_together)
    )
    part_stats = items.groupBy("part").count().join(skipped, "part", "left")
    lift = (
        col("together")
        / col("baskets_a")
        * checkpoint.metrics["baskets"]
        / col("baskets_b")
    )
    pairs = _probe_big_baskets(candidates, part_stats, big_basket_items).filter(
        col("together") >= min_together
    )
    return pairs.select(
        *_PAIR_KEYS, "together", "baskets_a", "baskets_b", lift.alias("lift")
    )


def _count_small_basket_pairs(items: DataFrame) -> DataFrame:
    """Generate each basket's pairs. `unprobed` counts the pair's parts that have a skipped basket."""
    item = struct("part", col("skipped").isNotNull().cast("int").alias("unprobed"))
    return (
        items.groupBy("basket")
        .agg(sort_array(collect_list(item)).alias("items"))
        .selectExpr("items", "posexplode(items) AS (place, b)")
        .selectExpr("b", "explode(slice(items, 1, place)) AS a")
        .selectExpr(
            "a.part AS part_a",
            "b.part AS part_b",
            "a.unprobed + b.unprobed AS unprobed",
        )
    )


def _probe_big_baskets(
    pairs: DataFrame, part_stats: DataFrame, big_basket_items: DataFrame
) -> DataFrame:
    """Add each part's basket count and the pair's total count, including skipped baskets with both parts."""
    for side in "ab":
        join_key = f"part_{side}"
        pairs = lookup_join(
            pairs,
            part_stats.toDF(join_key, f"baskets_{side}", f"skipped_{side}"),
            join_key,
        )
    for side, other_side in ("ab", "ba"):
        keys = [f"skipped_{side}", f"part_{other_side}"]
        pairs = with_match_flag(
            pairs,
            big_basket_items.select("basket", "part").toDF(*keys),
            keys,
            f"in_{side}",
        )
    return pairs.selectExpr(
        "*",
        "listed + int(in_a) + int(in_b AND NOT skipped_a <=> skipped_b) AS together",
    )


def parts_bought_together(
    spark: SparkSession, data_dir: str, *, min_together: int = 2
) -> DataFrame:
    """Find pairs of parts that are frequently ordered together and compute their lift."""
    return count_part_pairs(read_table(spark, data_dir, "lineitem"), min_together)
