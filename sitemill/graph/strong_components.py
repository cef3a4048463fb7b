"""Strongly connected components, computed from many random pivots in parallel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, struct, when, xxhash64

from sitemill.graph.frontiers import filter_improved_candidates
from sitemill.graph.links import (
    LinkGraph,
    assign_group_representatives,
    with_endpoint_labels,
)
from sitemill.operators.chains import resolve_chains
from sitemill.operators.joins import probe, salted_lookup_join
from sitemill.plans.workspace import (
    Checkpoint,
    Journal,
    materialize,
    releases_working_tables,
)


@releases_working_tables
def strong_components(graph: LinkGraph) -> DataFrame:
    """Return the id (minimum node id) and size of each node's strongly connected component.

    Node ids are hashed to randomize their order. The hash is one-to-one on 64-bit ids.
    Each chain is contracted to a single link, then assigned to the component containing both endpoints, if any.
    """
    links = graph.links.select(xxhash64("src"), xxhash64("dst")).toDF("src", "dst")
    chain_nodes = materialize(_find_chain_endpoints(links))
    junction_links = salted_lookup_join(
        links, chain_nodes.selectExpr("name AS src"), ["src"], ["dst"], "left_anti"
    )
    with_exits = salted_lookup_join(
        junction_links,
        chain_nodes.withColumnRenamed("name", "dst"),
        ["dst"],
        ["src"],
        "left",
    )
    junction_labels = _label_by_pivots(
        materialize(with_exits.selectExpr("src", "coalesce(exit, dst) AS dst"))
    )

    for end in ("entry", "exit"):
        chain_nodes = salted_lookup_join(
            chain_nodes, junction_labels.toDF(end, f"{end}_label"), [end], ["name"]
        )
    resolved = junction_labels.union(
        chain_nodes.filter("entry_label = exit_label").select("name", "entry_label")
    )
    labels = graph.nodes.withColumn("name", xxhash64("node")).join(
        resolved, "name", "left"
    )
    return assign_group_representatives(
        materialize(labels.selectExpr("node", "coalesce(label, name) AS label")),
        "component",
    )


def _find_chain_endpoints(links: DataFrame) -> DataFrame:
    """Return the chain's `entry` and `exit` junctions for each node with in-degree and out-degree 1."""
    adjacency = links.selectExpr(
        "stack(2, src, dst, NULL, dst, NULL, src) AS (name, next, previous)"
    )
    node_summary = adjacency.groupBy("name").agg(
        F.expr("count(next) = 1 AND count(previous) = 1 AS is_inner"),
        *(F.max(direction).alias(direction) for direction in ("next", "previous")),
    )
    successors = node_summary.filter("is_inner").selectExpr(
        "stack(2, array(name, 0), array(previous, 0), array(name, 1), array(next, 1)) AS (node, successor)"
    )
    endpoints_by_node = (
        resolve_chains(successors).dropna().groupBy(col("node")[0].alias("name"))
    )
    return endpoints_by_node.agg(
        F.expr("min_by(end[0], node[1]) AS entry"),
        F.expr("max_by(end[0], node[1]) AS exit"),
    )


def _label_by_pivots(links: DataFrame) -> DataFrame:
    """Return component assignments (`name`, `label`) covering at least every node on a cycle.

    Each iteration finds every node's minimum ancestor and minimum descendant. If they match, the node
    belongs to that pivot's component. Nodes that differ in either value cannot share a component,
    so the links between them are dropped and the search repeats on the remaining subgraphs.
    """
    checkpoint, resolved = Checkpoint(), Journal()
    while not checkpoint.metrics or checkpoint.metrics["links"]:
        min_labels = _propagate_min_labels(links)
        resolved.append(
            min_labels.filter("above = below").selectExpr(
                "node AS name", "above AS label"
            )
        )
        subgraph_labels = min_labels.filter("above != below").select(
            "node", struct("above", "below")
        )
        internal_links = with_endpoint_labels(links, subgraph_labels).filter(
            "src_label = dst_label"
        )
        links = checkpoint.save(
            _trim_sources_and_sinks(materialize(internal_links.select("src", "dst"))),
            links=count("*"),
        )
    return resolved.read()


def _trim_sources_and_sinks(links: DataFrame) -> DataFrame:
    """Drop links incident to source or sink nodes, which cannot be part of a cycle."""
    non_sources = links.selectExpr("dst AS src").distinct()
    non_sinks = links.selectExpr("src AS dst").distinct()
    links = salted_lookup_join(links, non_sources, ["src"], ["dst"], "left_semi")
    return salted_lookup_join(links, non_sinks, ["dst"], ["src"], "left_semi")


@releases_working_tables
def _propagate_min_labels(links: DataFrame) -> DataFrame:
    """Return each linked `node` with its minimum ancestor (`above`) and descendant (`below`), including itself.

    Labels propagate between neighbours. Each accepted label implies a path, which is reused as a shortcut
    link. Shortcuts get longer each iteration, so the iteration count is logarithmic in the path length.
    Each iteration writes and propagates only the labels that decreased.
    """
    links = materialize(
        _labels_to_shortcuts(
            links.selectExpr("true AS is_above", "src AS lowest", "dst AS node")
        ).orderBy("speaker", "node")
    )
    labels = Journal(lambda df: df.orderBy("node"))
    join_keys = ["speaker", "is_above"]

    def to_messages(node_labels: DataFrame) -> DataFrame:
        return node_labels.withColumnRenamed("node", "speaker")

    def get_min_labels(messages: DataFrame) -> DataFrame:
        return (
            messages.filter("lowest < node")
            .groupBy("node", "is_above")
            .agg(F.min("lowest").alias("lowest"))
        )

    updates = labels.append(
        get_min_labels(links.withColumnRenamed("speaker", "lowest")), news=count("*")
    )
    while labels.metrics["news"]:
        known_labels = labels.read()
        from_new_labels = probe(
            links.union(_labels_to_shortcuts(known_labels)),
            to_messages(updates),
            join_keys,
        )
        from_new_shortcuts = probe(
            to_messages(known_labels), _labels_to_shortcuts(updates), join_keys
        )
        candidates = get_min_labels(from_new_labels.unionByName(from_new_shortcuts))
        updates = labels.append(
            filter_improved_candidates(
                candidates, known_labels, ["node", "is_above"], "lowest"
            ),
            news=count("*"),
        )
    labels_by_node = (
        labels.read()
        .unionByName(links.select("node"), allowMissingColumns=True)
        .groupBy("node")
    )
    min_exprs = (
        F.min(when(col("is_above") == is_above, col("lowest")))
        for is_above in (True, False)
    )
    return materialize(
        labels_by_node.agg(*(least(expr, "node") for expr in min_exprs)).toDF(
            "node", "above", "below"
        )
    )


def _labels_to_shortcuts(labels: DataFrame) -> DataFrame:
    """Convert each label to a shortcut from `lowest` to `node`, plus its reverse for the opposite direction."""
    shortcuts = labels.selectExpr("lowest AS speaker", "is_above", "node")
    return shortcuts.union(labels.selectExpr("node", "NOT is_above", "lowest"))


def link_strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components of the article link graph."""
    return strong_components(LinkGraph.read(spark, data_dir))
