"""Single-source shortest paths.

A plain breadth-first search takes one pass per hop, which is too expensive on long chains of pages.
A shortest path never backtracks, however, so a link inside a chain has only one possible predecessor
link. Such links are traced back to a junction by pointer doubling, which lets the search traverse
a whole chain in one pass, whether it is linked in one direction or in both.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, lit, struct

from sitemill.graph.frontiers import filter_improved_candidates
from sitemill.graph.links import LinkGraph
from sitemill.operators.chains import resolve_chains
from sitemill.operators.joins import lookup_join, probe
from sitemill.plans.workspace import (
    Checkpoint,
    Journal,
    materialize,
    releases_working_tables,
)

_SMALL_FRONTIER_SIZE = 100
_SMALL_FRONTIER_STEPS = 4


def find_most_linked_node(graph: LinkGraph) -> int | None:
    """Return the node with the highest in-degree (lowest id on a tie), or None if the graph has no nodes."""
    top_row = graph.degrees().orderBy(desc("in_degree"), "node").first()
    return top_row["node"] if top_row else None


@releases_working_tables
def shortest_paths(graph: LinkGraph, start: int | None) -> DataFrame:
    """Return each node's directed distance from `start` in `hops`, and the lowest `previous_id` on a shortest path.

    Each pass writes only the nodes whose distance improved, and shuffles known distances only for the
    nodes it reaches. A small frontier is expanded several steps per pass.
    """
    shortcuts = materialize(
        _compress_chains(graph.links, start).orderBy("junction", "dst")
    )
    journal = Journal(lambda df: df.orderBy("node"))
    improved = graph.nodes.filter(col("node") == lit(start)).selectExpr(
        "node", "0L AS hops", "true AS is_open"
    )
    while True:
        frontier = (
            journal.append(improved, open=count_if("is_open"))
            .filter("is_open")
            .drop("is_open")
        )
        if not journal.metrics["open"]:
            break
        improved = filter_improved_candidates(
            _expand_frontier(shortcuts, frontier), journal.read(), ["node"], "hops"
        )

    distances = materialize(
        journal.read().groupBy("node").agg(F.min("hops").alias("hops"))
    )
    incoming = lookup_join(graph.links, distances.toDF("src", "hops"), "src").groupBy(
        col("dst").alias("node")
    )
    predecessors = incoming.agg(
        F.min(struct("hops", "src"))["src"].alias("previous_id")
    )
    all_nodes = graph.nodes.join(distances, "node", "left").join(
        predecessors, "node", "left"
    )
    return all_nodes.selectExpr(
        "node AS article_id",
        "int(hops) AS hops",
        "IF(hops > 0, previous_id, NULL) AS previous_id",
    )


def _expand_frontier(shortcuts: DataFrame, frontier: DataFrame) -> DataFrame:
    """Return the minimum `hops` per node within a few steps. `is_open` flags minima found only in the last step."""
    candidates, is_last = [], False
    while not is_last:
        expanded = probe(shortcuts, frontier.toDF("junction", "hops"), ["junction"])
        checkpoint = Checkpoint()
        expanded = expanded.groupBy(col("dst").alias("node")).agg(
            expr("min(hops + length) AS hops")
        )
        frontier = checkpoint.save(expanded, nodes=count("*"))
        is_last = (
            len(candidates) + 1 == _SMALL_FRONTIER_STEPS
            or not 0 < checkpoint.metrics["nodes"] <= _SMALL_FRONTIER_SIZE
        )
        candidates.append(frontier.withColumn("is_open", lit(is_last)))
    best = (
        reduce(DataFrame.union, candidates)
        .groupBy("node")
        .agg(F.min(struct("hops", "is_open")).alias("best"))
    )
    return best.select("node", "best.*")


def _compress_chains(links: DataFrame, start: int | None) -> DataFrame:
    """Annotate each link with its nearest upstream `junction` and the path `length` from there to `dst`."""
    incoming_stats = links.groupBy("dst").agg(F.min("src"), F.max("src"), count("*"))
    low_in_degree = incoming_stats.toDF("src", "low", "high", "ways_in").filter(
        "ways_in <= 2"
    )
    chain_pointers = (
        lookup_join(links, low_in_degree.filter(col("src") != lit(start)), "src")
        .filter("ways_in = 1 OR dst IN (low, high)")
        .selectExpr(
            "array(src, dst) AS node",
            "array(IF(dst = low, high, low), src) AS successor",
        )
    )
    chains = resolve_chains(chain_pointers).selectExpr(
        "node[0] AS src", "node[1] AS dst", "end", "hops"
    )
    return links.join(chains, ["src", "dst"], "left").selectExpr(
        "src",
        "dst",
        "coalesce(end[0], src) AS junction",
        "coalesce(hops, 0) + 1 AS length",
    )


def link_distances(
    spark: SparkSession, data_dir: str, *, start: int | None = None
) -> DataFrame:
    """Compute each article's click distance from `start`, which defaults to the most linked article."""
    graph = LinkGraph.read(spark, data_dir)
    return shortest_paths(
        graph, find_most_linked_node(graph) if start is None else start
    )
