"""Weights that split a link's path contribution between the forward and backward searches.

When a link connects many sources to few targets, many forward searches each contribute a small value,
while few backward searches each contribute a large one. Sampling estimates the former far more accurately.
Each path endpoint is therefore weighted in proportion to the squared node count on its side (the power
heuristic of Veach and Guibas, SIGGRAPH 1995), estimated from that side's walk count and the endpoint's distance.
The two weights sum to 1, so a poor estimate requires more searches but leaves the result unbiased.

A node's reach is the rounded log2 of its squared short-walk count. A link's directional bias is the
forward reach of its destination minus the backward reach of its source. Reversing the links negates it.
"""

from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from sitemill.graph.links import with_endpoint_labels
from sitemill.plans.workspace import Checkpoint

_WALK_STEPS = 3
# Assumed growth in node count for each additional hop from a link.
_GROWTH_FACTOR = 5.0
# Extra hops assumed for endpoints at or beyond the maximum tracked distance.
_FAR_STEPS = 2
_MAX_REACH = 127
_DIRECTIONS = "ahead", "behind"


def compute_link_biases(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Compute each link's directional bias. Node indices must be less than `num_nodes`."""

    def compute_reach(nodes: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
        walk_counts = np.ones(num_nodes)
        for _ in range(_WALK_STEPS):
            walk_counts = 1 + np.bincount(nodes, walk_counts[neighbours], num_nodes)
        return np.minimum(np.rint(2 * np.log2(walk_counts)), _MAX_REACH).astype(np.int8)

    return compute_reach(src, dst)[dst] - compute_reach(dst, src)[src]


def compute_node_reach(links: DataFrame) -> DataFrame:
    """Compute forward (`ahead`) and backward (`behind`) reach per linked `node`, for a graph of any size."""
    endpoints = links.selectExpr("stack(2, src, 1D, 0D, dst, 0D, 1D)")
    checkpoint = Checkpoint()
    walk_count_agg = struct(
        *((1 + F.sum(side)).alias(side) for side in _DIRECTIONS)
    ).alias("walks")
    for step in range(1, _WALK_STEPS + 1):
        walk_counts = checkpoint.save(
            endpoints.toDF("node", *_DIRECTIONS).groupBy("node").agg(walk_count_agg)
        )
        if step < _WALK_STEPS:
            endpoints = with_endpoint_labels(links, walk_counts)
            endpoints = endpoints.selectExpr(
                "stack(2, src, dst_label.ahead, 0D, dst, 0D, src_label.behind)"
            )
    reach_exprs = (
        f"tinyint(least(rint(2 * log2(walks.{side})), {_MAX_REACH})) AS {side}"
        for side in _DIRECTIONS
    )
    return walk_counts.selectExpr("node", *reach_exprs)


def compute_source_weights(
    biases: np.ndarray, distance: int, farthest: int
) -> np.ndarray:
    """Return weights for a source `distance` hops before each link and targets 0, 1, ... hops after it.

    The result has one row per target distance and one column per link. Distances are capped at `farthest`.
    """
    return (
        _weights_by_bias(min(distance, farthest), farthest)
        .take(biases.view(np.uint8), axis=0)
        .T
    )


@cache
def _weights_by_bias(distance: int, farthest: int) -> np.ndarray:
    biases = np.arange(256, dtype=np.uint8).view(np.int8)
    hops = np.append(np.arange(farthest), farthest + _FAR_STEPS)
    return 1 / (
        1 + np.outer(2.0**biases, _GROWTH_FACTOR ** (2 * (hops - hops[distance])))
    )
