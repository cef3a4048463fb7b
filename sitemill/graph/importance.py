"""Link analysis algorithms: PageRank and Kleinberg's HITS (hubs and authorities)."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from math import log

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from sitemill.graph.links import LinkGraph
from sitemill.operators.joins import lookup_join
from sitemill.plans.sizing import estimate_task_count
from sitemill.plans.workspace import Checkpoint, materialize

HUB_DEGREE_THRESHOLD = 100_000
_STEPS_PER_CHECKPOINT = 4


@contextmanager
def _link_propagator(
    links: DataFrame, degrees: DataFrame, degree: str, hub_links: int
) -> Iterator[Callable[..., DataFrame]]:
    """Yield a function that propagates values along links and sums them per destination node.

    Links are partitioned, sorted and cached once, so each iteration shuffles only scores and partial
    sums. Each node's links are salted into buckets of about `hub_links` rows, based on its `degree`.
    """
    salt_count_expr = f"{degree} DIV {hub_links} + 1"
    salted_links = (
        lookup_join(links.toDF("node", "receiver"), degrees, "node")
        .selectExpr(
            "node", f"pmod(hash(receiver), {salt_count_expr}) AS part", "receiver"
        )
        .repartition(estimate_task_count(links), "node", "part")
        .sortWithinPartitions("node", "part")
        .persist()
    )

    def propagate(scores: DataFrame, **value_exprs: str) -> DataFrame:
        message_exprs = (f"{expr} AS {name}" for name, expr in value_exprs.items())
        messages = scores.selectExpr(
            "node",
            f"explode(sequence(0L, {salt_count_expr} - 1)) AS part",
            *message_exprs,
        )
        joined = salted_links.join(messages, ["node", "part"])
        sums = (F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in value_exprs)
        return (
            joined.selectExpr("receiver AS node", *value_exprs)
            .unionByName(degrees, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                *sums,
                F.expr("max(in_degree) AS in_degree"),
                F.expr("max(out_degree) AS out_degree"),
            )
        )

    try:
        yield propagate
    finally:
        salted_links.unpersist()


def page_rank(
    graph: LinkGraph,
    damping: float = 0.85,
    tolerance: float = 0.01,
    hub_links: int = HUB_DEGREE_THRESHOLD,
) -> DataFrame:
    """Return each node's degrees and its PageRank, accurate to a relative error of `tolerance`.

    Teleportation, including from dangling nodes, is uniform and only scales the result. Each iteration
    therefore adds a constant per node, and ranks are normalized at the end. Convergence is determined
    by an error bound derived from each node's latest delta rather than by a fixed iteration count.
    """
    if not (0 < damping < 1 and tolerance > 0):
        raise ValueError("damping must lie between 0 and 1, and tolerance above 0")
    degree_checkpoint = Checkpoint()
    rank_checkpoint = Checkpoint()
    degrees = degree_checkpoint.save(graph.degrees(), nodes=count("*"))
    reset_prob = 1 - damping
    # If every delta is at most t * (reset_prob + rank / walk_length_bound), the error is at most 2t,
    # or 4t after normalization. `walk_length_bound` bounds the mean length of walks ending at any node.
    walk_length_bound = (
        log(max(degree_checkpoint.metrics["nodes"], 1) / reset_prob) / -log(damping)
        + 1 / reset_prob
    )
    error_bound = zeroifnull(
        F.max(4 * F.abs("change") / (reset_prob + col("rank") / walk_length_bound))
    )

    ranks = degrees.withColumn("rank", lit(1.0))
    with _link_propagator(graph.links, degrees, "out_degree", hub_links) as propagate:

        def update_ranks(previous_ranks: DataFrame, *columns: str) -> DataFrame:
            contributions = {
                column: f"try_divide({damping}D * {column}, out_degree)"
                for column in columns
            }
            return propagate(previous_ranks, **contributions).withColumn(
                "rank", F.expr(f"rank + {reset_prob}D")
            )

        # Propagating the previous delta gives the next one, which avoids joining consecutive iterations.
        ranks = update_ranks(ranks, "rank").withColumn("change", col("rank") - 1)
        while (
            not rank_checkpoint.metrics or rank_checkpoint.metrics["error"] > tolerance
        ):
            for _ in range(_STEPS_PER_CHECKPOINT):
                ranks = update_ranks(ranks, "rank", "change")
            ranks = rank_checkpoint.save(ranks, error=error_bound, total=F.sum("rank"))
    normalized_rank = (col("rank") / rank_checkpoint.metrics["total"]).alias(
        "page_rank"
    )
    return ranks.select(
        col("node").alias("article_id"), normalized_rank, "in_degree", "out_degree"
    )


def hub_and_authority_scores(
    graph: LinkGraph, iterations: int = 10, hub_links: int = HUB_DEGREE_THRESHOLD
) -> DataFrame:
    """Compute HITS scores over `iterations` rounds. Each score column sums to 1 or is all zeros.

    Normalization commutes with summation, so it is applied only when scores are checkpointed.
    """
    if iterations < 1:
        raise ValueError("there must be at least one iteration")
    degrees = materialize(graph.degrees())
    authority_checkpoint = Checkpoint()

    def save_and_normalize(scores: DataFrame, checkpoint: Checkpoint) -> DataFrame:
        saved = checkpoint.save(scores, total=F.sum("score"))
        return saved.withColumn(
            "score", col("score") / (checkpoint.metrics["total"] or 1.0)
        )

    with (
        _link_propagator(
            graph.links, degrees, "out_degree", hub_links
        ) as propagate_forward,
        _link_propagator(
            graph.links.select("dst", "src"), degrees, "in_degree", hub_links
        ) as propagate_backward,
    ):
        authorities = degrees.withColumn("score", col("in_degree").cast("double"))
        for iteration in range(1, iterations):
            authorities = propagate_forward(
                propagate_backward(authorities, score="score"), score="score"
            )
            if (
                2 * iteration % _STEPS_PER_CHECKPOINT == 0
                and iteration + 1 < iterations
            ):
                authorities = save_and_normalize(authorities, authority_checkpoint)
        authorities = save_and_normalize(authorities, authority_checkpoint)
        hubs = save_and_normalize(
            propagate_backward(authorities, score="score"), Checkpoint()
        )
    return hubs.selectExpr("node AS article_id", "score AS hub_score").join(
        authorities.selectExpr("node AS article_id", "score AS authority_score"),
        "article_id",
    )


def article_pagerank(
    spark: SparkSession,
    data_dir: str,
    *,
    damping: float = 0.85,
    tolerance: float = 0.01,
) -> DataFrame:
    """Compute PageRank for every article in the link graph."""
    return page_rank(LinkGraph.read(spark, data_dir), damping, tolerance)


def hubs_and_authorities(
    spark: SparkSession, data_dir: str, *, iterations: int = 10
) -> DataFrame:
    """Compute HITS hub and authority scores for every article."""
    return hub_and_authority_scores(LinkGraph.read(spark, data_dir), iterations)
