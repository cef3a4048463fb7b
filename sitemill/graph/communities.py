"""Community detection by modularity-based label propagation (after Barber and Clark, 2009)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, count_if, expr

from sitemill.graph.links import LinkGraph, assign_group_representatives
from sitemill.operators.joins import salted_lookup_join
from sitemill.plans.sizing import fits_broadcast
from sitemill.plans.workspace import (
    Checkpoint,
    materialize,
    releases_working_tables,
    working_tables,
)

# Update only some nodes in each pass, or neighbours would swap labels indefinitely.
_MOVING_PERCENT = 70
# Modularity has stalled once this many consecutive passes fail to beat its best by `_MIN_MODULARITY_GAIN`.
_MAX_STALLED_PASSES = 3
_MIN_MODULARITY_GAIN = 1e-3


@releases_working_tables
def find_communities(graph: LinkGraph, max_passes: int = 200) -> DataFrame:
    """Return each node's community, identified by its lowest node id, and the community's size.

    Every node starts as a singleton. In each pass, most nodes join the neighbouring community where
    their edge count most exceeds the count expected by chance. Subtracting the expected count stops
    hubs from spreading one label across the graph. Labels propagate only along edges, so no community
    spans two components. Iteration stops when no node has a better community, or when modularity has
    stalled and no singleton has one. Raises RuntimeError if it does not converge within `max_passes`.
    """
    edge_checkpoint = Checkpoint()
    checkpoint = Checkpoint()
    edges = edge_checkpoint.save(graph.neighbours().toDF("node", "dst"))
    degrees = materialize(edges.groupBy("node").agg(count("*").alias("degree")))
    edges = edge_checkpoint.save(
        salted_lookup_join(edges, degrees, ["node"], ["dst"]), ends=count("*")
    )
    labels = degrees.withColumn("label", col("node"))
    best_modularity = -1.0
    best_pass = 0
    for pass_index in range(max_passes):
        with working_tables() as keep:
            labels = checkpoint.save(
                _run_local_move_pass(
                    labels, edges, max(edge_checkpoint.metrics["ends"], 1), pass_index
                ),
                restless=count_if("is_restless"),
                lonely=count_if(col("is_restless") & col("is_alone")),
                modularity=F.sum("modularity"),
            )
            keep(labels)
        if (
            checkpoint.metrics["restless"]
            and checkpoint.metrics["modularity"]
            >= best_modularity + _MIN_MODULARITY_GAIN
        ):
            best_modularity = checkpoint.metrics["modularity"]
            best_pass = pass_index
        if not checkpoint.metrics["restless"] or (
            pass_index - best_pass >= _MAX_STALLED_PASSES
            and not checkpoint.metrics["lonely"]
        ):
            all_nodes = graph.nodes.join(labels, "node", "left")
            return assign_group_representatives(
                all_nodes.withColumn("label", coalesce("label_before", "node")),
                "community",
            )
    raise RuntimeError(f"the communities have not settled in {max_passes} passes")


def _run_local_move_pass(
    labels: DataFrame, edges: DataFrame, total_degree: int, seed: int
) -> DataFrame:
    """Run one label propagation pass. All columns except the new `label` describe the state before it.

    `is_restless` flags nodes that had a better community, whether or not they moved, and `modularity`
    is each node's contribution to the total. A community's `volume` is the sum of its members' degrees,
    from which a node subtracts its `own_share`. Volumes are attached to the labels and degrees to the
    edges, so the edges are joined only once. Joins are salted against skew from hubs and large communities.
    """
    members = labels.selectExpr("node", "degree", "label AS option")
    volumes = members.groupBy("option").agg(F.sum("degree").alias("volume"))
    members = salted_lookup_join(members, volumes, ["option"], ["node"])
    dst_labels = members.selectExpr("node AS dst", "option", "volume")
    # Spark overestimates join output sizes. `dst_labels` has one row per row of `labels`, whose size is known.
    if fits_broadcast(labels):
        neighbour_labels = edges.join(broadcast(dst_labels), "dst")
    else:
        neighbour_labels = salted_lookup_join(edges, dst_labels, ["dst"], ["node"])
    candidates = (
        members.selectExpr("*", "0 AS edges", "degree AS own_share")
        .unionByName(
            neighbour_labels.drop("dst").selectExpr("*", "1 AS edges", "0 AS own_share")
        )
        .groupBy("node", "degree", "option", "volume")
        .agg(F.sum("edges").alias("edges"), F.sum("own_share").alias("own_share"))
    )
    # Round gains to whole edges and break ties in favour of the larger community, so that the small
    # communities of the early passes merge instead of stalling.
    gain = f"rint(edges - degree / {total_degree} * (volume - own_share))"
    may_move = f"pmod(xxhash64({seed}, node), 100) < {_MOVING_PERCENT}"
    return (
        candidates.groupBy("node", "degree")
        .agg(
            expr(f"max_by(option, struct({gain}, volume, option)) AS best"),
            *(
                expr(f"max({name}) FILTER (WHERE own_share > 0) AS own_{name}")
                for name in ("option", "edges", "volume")
            ),
        )
        .selectExpr(
            "node",
            "degree",
            "own_option AS label_before",
            f"IF({may_move}, best, own_option) AS label",
            "best != own_option AS is_restless",
            "own_volume = degree AS is_alone",
            f"(own_edges - degree / {total_degree} * own_volume) / {total_degree} AS modularity",
        )
    )


def link_communities(
    spark: SparkSession, data_dir: str, *, max_passes: int = 200
) -> DataFrame:
    """Group articles into communities that link mostly among themselves."""
    return find_communities(LinkGraph.read(spark, data_dir), max_passes)
