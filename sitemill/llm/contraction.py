"""A graph contraction step that computes connected components locally within each block of edges."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, min_by, pmod, xxhash64

_LINKS_PER_BLOCK = 500_000


def names_by_block(links: DataFrame, seed: int) -> DataFrame:
    """Map each node (`src`) to a component label (`name`): the lowest-hash node reachable within a block.

    Edges are hash-partitioned on both endpoints into bounded blocks, which avoids skew from high-degree nodes.
    Each node is compared with at least all its neighbours, so the graph shrinks by a constant factor or more.
    """
    block_id = pmod(
        xxhash64(lit(seed), "src", "dst"), links.count() // _LINKS_PER_BLOCK + 1
    )
    rank_cols = {
        f"{endpoint}_rank": xxhash64(lit(seed), endpoint) for endpoint in ("src", "dst")
    }
    blocks = links.withColumns({**rank_cols, "block": block_id}).groupBy("block")
    candidate_labels = blocks.applyInArrow(
        _find_component_roots, "src bigint, name bigint"
    ).groupBy("src")
    return candidate_labels.agg(
        min_by("name", xxhash64(lit(seed), "name")).alias("name")
    )


def _find_component_roots(links: pa.Table) -> pa.Table:
    """Find each node's root by union-find, attaching higher-ranked roots to lower ones with path compression."""

    def concat_endpoints(suffix: str) -> np.ndarray:
        return np.concatenate(
            [links[endpoint + suffix].to_numpy() for endpoint in ("src", "dst")]
        )

    _, first_indices, endpoints = np.unique(
        concat_endpoints("_rank"), return_index=True, return_inverse=True
    )
    nodes = concat_endpoints("")[first_indices]
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(first_indices))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return pa.table({"src": nodes, "name": nodes[roots]})
