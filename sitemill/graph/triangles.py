"""Triangle counts and clustering coefficients."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    try_divide,
    zeroifnull,
)

from sitemill.graph.links import LinkGraph, symmetrize_links
from sitemill.operators.joins import lookup_join
from sitemill.plans.workspace import materialize


def count_triangles(graph: LinkGraph) -> DataFrame:
    """Return each node's degree, triangle count and local clustering coefficient.

    Edges are oriented towards their higher-degree endpoint, so hubs have almost no outgoing edges
    and no out-degree exceeds sqrt(2 * edge count). Each triangle is found once by intersecting
    two of these short adjacency lists, without enumerating pairs of neighbours.
    """
    edges = graph.links.selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    ).distinct()
    degrees = (
        symmetrize_links(edges)
        .groupBy(col("src").alias("node"))
        .agg(count("*").alias("degree"))
    )
    for endpoint in ("src", "dst"):
        ranks = degrees.selectExpr(
            f"node AS {endpoint}", f"struct(degree, node) AS {endpoint}_rank"
        )
        edges = lookup_join(edges, ranks, endpoint)
    oriented_edges = materialize(
        edges.selectExpr(
            "least(src_rank, dst_rank).node AS low",
            "greatest(src_rank, dst_rank).node AS high",
        )
    )
    adjacency = oriented_edges.groupBy("low").agg(collect_list("high"))
    with_low_neighbours = lookup_join(
        oriented_edges, adjacency.toDF("low", "above_low"), "low"
    )
    triangle_counts = (
        lookup_join(with_low_neighbours, adjacency.toDF("high", "above_high"), "high")
        .select(
            "low",
            "high",
            explode(array_intersect("above_low", "above_high")).alias("top"),
        )
        .select(explode(array("low", "high", "top")).alias("node"))
        .groupBy("node")
        .agg(count("*").alias("triangles"))
    )
    node_stats = (
        graph.nodes.join(degrees, "node", "left")
        .join(triangle_counts, "node", "left")
        .fillna(0)
    )
    possible_triangles = col("degree") / 2 * (col("degree") - 1)
    clustering = zeroifnull(try_divide("triangles", possible_triangles))
    return node_stats.withColumn("clustering", clustering).withColumnRenamed(
        "node", "article_id"
    )


def link_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles per article to measure how densely its neighbours are connected."""
    return count_triangles(LinkGraph.read(spark, data_dir))
