"""Link prediction using exact resource allocation scores (Zhou et al., 2009).

Pairs are enumerated only for neighbours of low-degree nodes. Candidates that share only hubs with a node
are found by a threshold search (Turtle and Flood, 1995), which scans each hub's adjacency list in id order
with growing batch sizes. A candidate's score is bounded by the total weight of its lowest-degree shared hub
and the node's higher-degree hubs, so a scan stops once that bound cannot beat the node's k-th best result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    isnull,
    least,
    lit,
    sequence,
    zeroifnull,
)

from sitemill.graph.links import LinkGraph
from sitemill.operators.joins import lookup_join, salted_lookup_join
from sitemill.operators.ordered import with_lags_and_running_totals
from sitemill.operators.ranking import top_per_group
from sitemill.plans.workspace import Checkpoint, materialize, releases_working_tables

_PAIR_KEYS = ["node", "other"]
_DECIMALS = 9
# Inflate bounds slightly, since floating-point sums of the same weights can differ in their last bits.
_ROUNDING_SAFETY_FACTOR = 1 + 1e-12
_GROWTH_FACTOR = 6


@releases_working_tables
def suggest_links(graph: LinkGraph, k: int = 5, hub_degree: int = 64) -> DataFrame:
    """Return each node's top `k` non-neighbours, scored by the sum of 1 / degree over common neighbours.

    `hub_degree` limits the number of pairs enumerated per link and does not affect the result.
    """
    edges = materialize(graph.neighbours().toDF(*_PAIR_KEYS))
    degrees = materialize(
        edges.groupBy(col("node").alias("via")).agg(count("*").alias("degree"))
    )
    weighted_edges = salted_lookup_join(
        edges.toDF("node", "via"), degrees, ["via"], ["node"]
    )
    weighted_edges = materialize(weighted_edges.withColumn("weight", 1 / col("degree")))
    hubs = _Hubs(materialize(weighted_edges.filter(col("degree") > hub_degree)))
    non_hub_scores = materialize(
        _unlinked(
            _score_common_neighbours(
                weighted_edges.filter(col("degree") <= hub_degree)
            ),
            edges,
        )
    )

    top_k_checkpoint = Checkpoint()
    lists_checkpoint = Checkpoint()
    top_k = top_k_checkpoint.save(
        _top_k_per_node(hubs.add_to(_prune_candidate_pairs(non_hub_scores, hubs, k)), k)
    )
    lists, offset = hubs.lists(), 0
    while True:
        lists = lists_checkpoint.save(
            _filter_active_lists(lists, top_k, k), lists=count("*")
        )
        if not lists_checkpoint.metrics["lists"]:
            return top_k.selectExpr(
                "node AS article_id",
                "place",
                "other AS suggested_id",
                "shared AS shared_neighbours",
                "score",
            )
        depth = max(_GROWTH_FACTOR * offset, 2 * k)
        candidates = materialize(hubs.read(lists, offset + 1, depth))
        pairs = _unlinked(candidates.select(*_PAIR_KEYS).distinct(), edges).selectExpr(
            *_PAIR_KEYS, "0L AS shared", "0D AS score"
        )
        # A pair that also shares non-hub neighbours is already in the top k with its full score, or cannot qualify.
        scores_by_pair = (
            hubs.add_to(pairs).union(top_k.drop("place")).groupBy(*_PAIR_KEYS)
        )
        top_k = top_k_checkpoint.save(
            _top_k_per_node(
                scores_by_pair.agg(
                    F.max("shared").alias("shared"), F.max("score").alias("score")
                ),
                k,
            )
        )
        lists = candidates.filter(
            (col("rank") == depth) & (col("degree") > depth)
        ).drop("rank")
        offset = depth


class _Hubs:
    """Index of the edges from each `node` to a hub (`via`), with the hub's `degree` and `weight`."""

    def __init__(self, hub_edges: DataFrame):
        self._spokes = hub_edges
        self.per_node = materialize(
            hub_edges.groupBy("node").agg(
                count("*").alias("hubs"), F.sum("weight").alias("most")
            )
        )
        ranked = with_lags_and_running_totals(
            hub_edges.select("via", "node"), ["via"], ["node"], totals={"rank": lit(1)}
        )
        self._members = materialize(ranked.withColumnRenamed("node", "other"))

    def lists(self) -> DataFrame:
        """Return the initial scan state per node-hub edge: an upper score `bound` and a null cursor (`other`)."""
        with_bounds = with_lags_and_running_totals(
            self._spokes, ["node"], ["weight", "via"], totals={"bound": col("weight")}
        )
        return with_bounds.select(
            "node", "via", "degree", "bound", lit(None).cast("long").alias("other")
        )

    def read(self, lists: DataFrame, first: int, last: int) -> DataFrame:
        """Read each adjacency list's candidates (`other`) with `rank` from `first` to `last`, inclusive."""
        ranks = explode(sequence(lit(first), least(lit(last), "degree")))
        return salted_lookup_join(
            lists.drop("other").withColumn("rank", ranks),
            self._members,
            ["via", "rank"],
            ["node"],
        )

    def add_to(self, pairs: DataFrame) -> DataFrame:
        """Add common hubs to each pair's `shared` count and `score`, probing from the node with fewer hubs."""
        pairs = materialize(pairs)
        hub_counts = self.per_node.drop("most")
        oriented_pairs = lookup_join(
            lookup_join(pairs, hub_counts, "node"),
            hub_counts.toDF("other", "other_hubs"),
            "other",
        ).selectExpr(
            *_PAIR_KEYS,
            "IF(hubs <= other_hubs, node, other) AS fewer",
            "IF(hubs <= other_hubs, other, node) AS more",
        )
        probes = lookup_join(
            oriented_pairs, self._spokes.withColumnRenamed("node", "fewer"), "fewer"
        )
        common_hubs = lookup_join(
            probes,
            self._spokes.selectExpr("node AS more", "via"),
            ["more", "via"],
            "left_semi",
        )
        return _sum_pair_scores(
            pairs.union(common_hubs.selectExpr(*_PAIR_KEYS, "1L", "weight"))
        )


def _score_common_neighbours(weighted_edges: DataFrame) -> DataFrame:
    """Return the count and total weight of common neighbours for each node pair that shares a `via` node."""
    paths = weighted_edges.join(
        weighted_edges.selectExpr("via", "node AS other"), "via"
    )
    return _sum_pair_scores(
        paths.selectExpr(*_PAIR_KEYS, "1L AS shared", "weight AS score")
    )


def _sum_pair_scores(paths: DataFrame) -> DataFrame:
    return paths.groupBy(*_PAIR_KEYS).agg(
        F.sum("shared").alias("shared"), F.sum("score").alias("score")
    )


def _unlinked(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    return pairs.filter("node != other").join(edges, _PAIR_KEYS, "left_anti")


def _top_k_per_node(scored_pairs: DataFrame, k: int) -> DataFrame:
    return top_per_group(
        scored_pairs, ["node"], [F.round("score", _DECIMALS).desc(), "other"], k
    )


def _prune_candidate_pairs(non_hub_scores: DataFrame, hubs: _Hubs, k: int) -> DataFrame:
    """Keep the candidates that could reach a node's top `k` if they shared all of its hubs."""
    thresholds = (
        _top_k_per_node(non_hub_scores, k)
        .filter(col("place") == k)
        .join(hubs.per_node, "node", "left")
    )
    thresholds = thresholds.select(
        "node", (col("score") - zeroifnull("most") - 2 * 10**-_DECIMALS).alias("bar")
    )
    return (
        lookup_join(non_hub_scores, thresholds, "node", "left")
        .filter("bar IS NULL OR score >= bar")
        .drop("bar")
    )


def _filter_active_lists(lists: DataFrame, top_k: DataFrame, k: int) -> DataFrame:
    """Keep the adjacency lists in which a candidate past the cursor (`other`) could still enter the top `k`."""
    thresholds = top_k.filter(col("place") == k).select(
        "node", F.round("score", _DECIMALS), "other"
    )
    bound = F.round(col("bound") * _ROUNDING_SAFETY_FACTOR, _DECIMALS)
    can_win_tie = expr("other IS NULL OR other < bar_id")
    can_qualify = (
        isnull("bar") | (bound > col("bar")) | ((bound == col("bar")) & can_win_tie)
    )
    with_thresholds = lookup_join(
        lists, thresholds.toDF("node", "bar", "bar_id"), "node", "left"
    )
    return with_thresholds.filter(can_qualify).select(*lists.columns)


def link_suggestions(spark: SparkSession, data_dir: str, *, k: int = 5) -> DataFrame:
    """Suggest new links for each article based on common neighbours."""
    return suggest_links(LinkGraph.read(spark, data_dir), k)
