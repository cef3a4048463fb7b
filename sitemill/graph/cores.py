"""K-core decomposition by h-index iteration (Montresor, De Pellegrini and Miorandi, IEEE TPDS 2013).

A node's core number is at most the largest h such that h of its neighbours have a bound of at least h.
Starting from the degrees and repeatedly applying this bound converges to the core numbers. Each node keeps
a histogram of its neighbours' bounds, and a node whose bound drops sends them only the delta. A pass
therefore costs only the links of the changed nodes, and a hub's links are never recounted.
Blocks of nodes are first peeled locally, so the passes only have to propagate changes across blocks.

A chain would need one pass per node, so the bounds are floored at 2. Nodes on dangling trees are
separated from those on cycles afterwards, by pruning whole chains at once.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
    shiftright,
)

from sitemill.graph.links import LinkGraph
from sitemill.graph.peeling import compute_block_core_bounds
from sitemill.operators.chains import resolve_chains
from sitemill.operators.joins import lookup_join, probe, salted_lookup_join
from sitemill.plans.workspace import (
    Checkpoint,
    Journal,
    materialize,
    releases_working_tables,
)

# Keep broadcasts small: each one goes through the driver, and there are two per pass.
_MOST_BROADCAST_ROWS = 2**16


@releases_working_tables
def core_numbers(graph: LinkGraph, block_edges: int = 1_000_000) -> DataFrame:
    """Return each node's `degree` and `core_number`, the largest k for which it belongs to the k-core.

    Each task holds about `block_edges` link endpoints in memory. This setting does not affect the result.
    """
    checkpoint = Checkpoint()
    edges = graph.neighbours().toDF("node", "neighbour")
    edges = checkpoint.save(edges.orderBy("node", "neighbour"), ends=count("*"))
    degrees = materialize(edges.groupBy("node").agg(count("*").alias("degree")))
    initial_bounds = materialize(
        compute_block_core_bounds(
            edges, degrees, checkpoint.metrics["ends"], block_edges
        )
    )
    bounds = materialize(_refine_core_bounds(edges, initial_bounds))
    two_core_edges = _prune_trees(
        lookup_join(edges, bounds.filter("bound = 2"), "node", "left_semi")
    )
    cores = bounds.filter("bound > 2").union(
        two_core_edges.select("node", lit(2)).distinct()
    )
    all_nodes = (
        graph.nodes.join(degrees, "node", "left")
        .fillna(0, "degree")
        .join(cores, "node", "left")
    )
    return all_nodes.selectExpr(
        "node AS article_id",
        "degree",
        "int(coalesce(bound, least(degree, 1))) AS core_number",
    )


def _refine_core_bounds(edges: DataFrame, first: DataFrame) -> DataFrame:
    """Lower each linked node's initial `bound`, given in `first`, to the greater of its core number and 2."""
    tallies = Journal(lambda df: _sum_tallies(df).orderBy("node"))
    bounds = Journal()
    messages = salted_lookup_join(edges, first, ["node"], ["neighbour"])
    messages = messages.selectExpr(
        "neighbour AS node", "bound AS level", "1 AS neighbours"
    )
    updates = _compute_h_indices(
        tallies.append(_sum_tallies(messages)), bound="neighbours"
    )
    updates = first.toDF("node", "before").join(updates.hint("merge"), "node")
    bitmap_checkpoint = Checkpoint()
    while True:
        updates = bounds.append(updates.filter("bound < before"), sunk=count("*"))
        if not bounds.metrics["sunk"]:
            all_bounds = first.union(bounds.read().select("node", "bound"))
            return all_bounds.groupBy("node").agg(F.min("bound").alias("bound"))
        messages = _join_adaptively(
            edges, updates, "node", bounds.metrics["sunk"]
        ).selectExpr(
            "neighbour AS node", "stack(2, before, -1, bound, 1) AS (level, neighbours)"
        )
        previous = tallies.read()
        deltas = tallies.append(_sum_tallies(messages), n_rows=count("*"))
        previous = _filter_tallies_by_nodes(
            previous,
            deltas.select("node"),
            tallies.metrics["n_rows"],
            bitmap_checkpoint,
        )
        combined = previous.withColumn("before", col("neighbours")).union(
            deltas.withColumn("before", lit(0))
        )
        updates = _compute_h_indices(combined, before="before", bound="neighbours")


def _join_adaptively(
    table: DataFrame, lookup: DataFrame, key: str, n_lookup_rows: int
) -> DataFrame:
    """Join `table` to a materialized `lookup`: broadcast it if small, or shuffle it to bypass the driver."""
    if n_lookup_rows <= _MOST_BROADCAST_ROWS:
        return probe(table, lookup, [key])
    return lookup_join(table, lookup.hint("shuffle_hash"), key)


def _filter_tallies_by_nodes(
    tallies: DataFrame, nodes: DataFrame, n_rows: int, checkpoint: Checkpoint
) -> DataFrame:
    """Filter `tallies` to `nodes`, which may have duplicates. Large sets are first packed into 64-bit bitmaps."""
    if n_rows <= _MOST_BROADCAST_ROWS:
        return probe(tallies, nodes, ["node"], "left_semi")
    bucket = shiftright("node", 6).alias("stretch")
    bit = expr("shiftleft(1L, int(node & 63))")
    bitmaps = checkpoint.save(
        nodes.groupBy(bucket).agg(bit_or(bit).alias("marks")), n_rows=count("*")
    )
    joined = _join_adaptively(
        tallies.select("*", bucket), bitmaps, "stretch", checkpoint.metrics["n_rows"]
    )
    return joined.filter(col("marks").bitwiseAND(bit) != 0).select(*tallies.columns)


def _sum_tallies(tallies: DataFrame) -> DataFrame:
    summed = tallies.groupBy("node", "level").agg(
        F.sum("neighbours").alias("neighbours")
    )
    return summed.filter("neighbours != 0")


def _compute_h_indices(tallies: DataFrame, **counts: str) -> DataFrame:
    """Compute each node's h-indices, floored at 2. `counts` maps output names to neighbour-count columns."""
    window = Window.partitionBy("node").orderBy(desc("level"))
    candidates = (
        least("level", F.sum(count_col).over(window)).alias(name)
        for name, count_col in counts.items()
    )
    h_indices = (greatest(F.max(name), lit(2)).alias(name) for name in counts)
    return tallies.select("node", *candidates).groupBy("node").agg(*h_indices)


def _prune_trees(edges: DataFrame) -> DataFrame:
    """Repeatedly remove leaves and return the remaining edges. Nodes that appear only as `neighbour` are kept.

    Each leaf is removed with the whole chain leading to it, so each pass halves the number of leaves.
    """
    checkpoint = Checkpoint()
    while True:
        edges = materialize(edges)
        node_stats = edges.groupBy("node").agg(
            count("*"), F.min("neighbour"), F.max("neighbour")
        )
        low_degree = node_stats.toDF("node", "degree", "a", "b").filter("degree <= 2")
        low_degree = checkpoint.save(low_degree, leaves=expr("count_if(degree = 1)"))
        if not checkpoint.metrics["leaves"]:
            return edges
        successors = low_degree.filter("degree = 2").selectExpr(
            "stack(2, array(a, node), array(node, b), array(b, node), array(node, a)) AS (node, successor)"
        )
        leaves = low_degree.filter("degree = 1").select("node")
        chains = resolve_chains(successors)
        chains = chains.dropna().selectExpr("node[1] AS node", "end[1] AS leaf")
        to_prune = leaves.union(
            lookup_join(chains, leaves.toDF("leaf"), "leaf", "left_semi").select("node")
        )
        edges = lookup_join(
            lookup_join(edges, to_prune, "node", "left_anti"),
            to_prune.toDF("neighbour"),
            "neighbour",
            "left_anti",
        )


def link_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-core number of each article in the link graph."""
    return core_numbers(LinkGraph.read(spark, data_dir))
