"""Upper bounds on core numbers, computed by k-core peeling within range-partitioned blocks of nodes.

Cascading removals within a block need no extra distributed pass, regardless of the cascade's length.
Neighbours outside the block use their degree as their removal level, so bounds never underestimate.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sitemill.operators.joins import lookup_join, salted_lookup_join
from sitemill.plans.tasks import (
    Batches,
    Columns,
    map_batches,
    sizes_to_offsets,
    concat_ranges,
)


def compute_block_core_bounds(
    edges: DataFrame, degrees: DataFrame, num_edges: int, edges_per_block: int
) -> DataFrame:
    """Return an upper `bound`, at least 2, on the core number of each linked `node`.

    `edges` has `num_edges` rows of `node` and `neighbour`. Each task processes about `edges_per_block` rows.
    Hubs with more neighbours than that are excluded from the blocks and use their `degree` as the bound.
    """
    hubs = degrees.filter(col("degree") > edges_per_block)
    non_hub_edges = lookup_join(edges, hubs, "node", "left_anti")
    non_hub_edges = salted_lookup_join(
        non_hub_edges, degrees.toDF("neighbour", "lasts_to"), ["neighbour"], ["node"]
    )
    blocks = non_hub_edges.repartitionByRange(
        num_edges // edges_per_block + 1, "node"
    ).sortWithinPartitions("node")
    block_bounds = map_batches(blocks, _peel_block, "node bigint, bound bigint")
    return block_bounds.union(hubs.selectExpr("node", "greatest(degree, 2)"))


def peel(
    nodes: np.ndarray, neighbours: np.ndarray, neighbour_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct `nodes` and their removal levels, starting at 2. Edges must be sorted by node.

    A node is removed once its remaining degree is at most the current level. Neighbours not in `nodes`
    are removed at the level given by `neighbour_bounds`. Each edge is traversed once.
    """
    ids, src, degrees = np.unique(nodes, return_inverse=True, return_counts=True)
    offsets = sizes_to_offsets(degrees)
    dst = np.searchsorted(ids, neighbours).clip(max=len(ids) - 1)
    is_internal = ids[dst] == neighbours
    boundary_edges = np.flatnonzero(~is_internal)[
        np.argsort(neighbour_bounds[~is_internal])
    ]
    boundary_src = src[boundary_edges]
    expiry = neighbour_bounds[boundary_edges]
    live_degrees = degrees.copy()
    levels = np.zeros(len(ids), np.int64)
    active = np.arange(len(ids))
    level = 2
    while len(active):
        num_expired = np.searchsorted(expiry, level, "right")
        np.subtract.at(live_degrees, boundary_src[:num_expired], 1)
        boundary_src = boundary_src[num_expired:]
        expiry = expiry[num_expired:]
        to_remove = active[live_degrees[active] <= level]
        while len(to_remove):
            levels[to_remove] = level
            removed_edges = concat_ranges(offsets[to_remove], degrees[to_remove])
            affected = dst[removed_edges[is_internal[removed_edges]]]
            np.subtract.at(live_degrees, affected, 1)
            to_remove = np.unique(
                affected[(live_degrees[affected] <= level) & (levels[affected] == 0)]
            )
        active = active[levels[active] == 0]
        level = level + 1
    return ids, levels


def _peel_block(batches: Batches) -> Iterator[Columns]:
    if record_batches := list(batches):
        edges = pa.Table.from_batches(record_batches)
        nodes, bounds = peel(
            *(edges[name].to_numpy() for name in ("node", "neighbour", "lasts_to"))
        )
        yield {"node": nodes, "bound": bounds}
