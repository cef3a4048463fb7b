"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, struct, xxhash64

from sitemill.graph.links import (
    LinkGraph,
    symmetrize_links,
    assign_group_representatives,
    with_endpoint_labels,
)
from sitemill.operators.joins import salted_lookup_join
from sitemill.plans.workspace import Checkpoint, materialize, releases_working_tables


def _compute_contraction_labels(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = (
        struct(xxhash64(lit(seed), end), col(end).alias("id")) for end in ("src", "dst")
    )
    return (
        symmetrize_links(edges)
        .groupBy("src")
        .agg(F.min(least(*hashed_endpoints))["id"].alias("name"))
    )


@releases_working_tables
def component_labels(
    graph: LinkGraph,
    new_names: Callable[[DataFrame, int], DataFrame] = _compute_contraction_labels,
) -> DataFrame:
    """Return each `node` with a `label` that identifies its weakly connected component.

    Each pass relabels every node with the id that has the lowest hash among itself and its
    neighbours, then merges nodes with the same label. The graph shrinks by a constant factor per pass,
    so the pass count is logarithmic in its size, regardless of its diameter. A custom `new_names` may
    map each node in the edges to the id of any other node it is connected to.
    """
    edges = graph.links
    checkpoint = Checkpoint()
    mappings = []
    while not mappings or checkpoint.metrics["edges"]:
        mapping = materialize(new_names(edges, len(mappings)))
        mappings.append(mapping)
        relabelled = with_endpoint_labels(edges, mapping).selectExpr(
            "src_label AS a", "dst_label AS b"
        )
        contracted = relabelled.filter("a != b").selectExpr(
            "least(a, b) AS src", "greatest(a, b) AS dst"
        )
        edges = checkpoint.save(contracted.distinct(), edges=count("*"))

    # Compose the mappings in reverse, smallest first, to keep the total work linear.
    labels = mappings.pop().toDF("node", "label")
    for mapping in reversed(mappings):
        node_to_name = mapping.toDF("node", "name")
        name_to_label = labels.toDF("name", "label")
        composed = salted_lookup_join(
            node_to_name, name_to_label, ["name"], ["node"], "left"
        )
        labels = checkpoint.save(
            composed.select("node", coalesce("label", "name").alias("label"))
        )
    all_nodes = graph.nodes.join(labels, "node", "left")
    return materialize(
        all_nodes.select("node", coalesce("label", "node").alias("label"))
    )


def connected_components(graph: LinkGraph) -> DataFrame:
    """Return each node's component, identified by its lowest node id, and the component's size."""
    return assign_group_representatives(component_labels(graph), "component")


def link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the link graph to identify isolated groups of articles."""
    return connected_components(LinkGraph.read(spark, data_dir))
