"""Resolve chains in which each node has a single successor."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, struct

from sitemill.operators.joins import lookup_join
from sitemill.plans.workspace import Checkpoint


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Given (`node`, `successor`) edges, return each node's terminal node (`end`) and distance to it (`hops`).

    Both are null if the chain enters a cycle. Uses pointer jumping: each iteration self-joins the
    known paths to double their length, so a million-edge chain takes about twenty iterations.
    If an iteration resolves no new nodes, the remaining ones can never be resolved.
    """
    checkpoint = Checkpoint()
    paths = checkpoint.save(
        edges.selectExpr("node", "successor", "1L AS hops", "false AS has_ended")
    )
    prev_unresolved_count = None
    while True:
        successor_paths = paths.select(
            col("node").alias("successor"),
            struct("successor", "hops", "has_ended").alias("onward"),
        )
        extended_paths = lookup_join(
            paths, successor_paths, "successor", "left"
        ).selectExpr(
            "node",
            "coalesce(onward.successor, successor) AS successor",
            "hops + coalesce(onward.hops, 0) AS hops",
            "coalesce(onward.has_ended, true) AS has_ended",
        )
        paths = checkpoint.save(extended_paths, open=count_if(~col("has_ended")))
        if checkpoint.metrics["open"] in (0, prev_unresolved_count):
            return paths.selectExpr(
                "node",
                "IF(has_ended, successor, NULL) AS end",
                "IF(has_ended, hops, NULL) AS hops",
            )
        prev_unresolved_count = checkpoint.metrics["open"]
