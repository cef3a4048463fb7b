"""Node and link betweenness contributions from shortest-path searches over given sources (Brandes, 2001).

Searches run forward or backward, so each path is found from both endpoints. A node's contribution is
credited to the search from the farther endpoint, or split evenly on a tie (based on the bisection
scaling of Geisberger, Sanders and Schultes, ALENEX 2008). Distances are capped at three hops.
The neighbours of a sampled source lie on its paths to nearly all nodes. Excluding these rare, very
large contributions keeps small samples accurate. Far fewer searches visit a link than a node, so link
contributions use the finer-grained weights from the `leans` module.

Both implementations take `searches` with columns `source` and `is_forward`, and return partial sums of
credits (`total`) and squared credits (`squares`) per `node`, which aggregate to the same result.
With `of_links`, rows are keyed by `src` and `dst` instead.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from sitemill.graph.block_searches import (
    BlockedGraph,
    get_key_columns,
    search_together,
    get_contributions_schema,
)
from sitemill.graph.bundles import (
    DISTANCES,
    add_credits,
    compute_link_credits,
    compute_node_credits,
    accumulate_dependencies,
)
from sitemill.graph.leans import compute_link_biases
from sitemill.plans.tasks import (
    Batches,
    Columns,
    map_batches,
    sizes_to_offsets,
    concat_ranges,
)
from sitemill.plans.workspace import Checkpoint, releases_working_tables, working_tables

_CELL_BATCH_SIZE = 2**21
_BLOCK_LINKS = 2**20
# Batch size per search direction.
_SEARCHES_AT_ONCE = 2_048
_SEARCH_KEYS = ["source", "is_forward"]


def shares_in_tasks(links: DataFrame, searches: DataFrame, of_links: bool) -> DataFrame:
    """Distribute searches across tasks that each hold all links. The caller must ensure the links fit in memory."""
    node_ids, endpoints = np.unique(
        np.array(links.toArrow().columns, np.int64), return_inverse=True
    )
    key_columns = get_key_columns(of_links)

    def search_partition(batches: Batches) -> Iterator[Columns]:
        keys = node_ids[endpoints] if of_links else node_ids[None]
        totals = np.zeros((2, keys.shape[1]))
        chunk_size = _CELL_BATCH_SIZE // max(endpoints.shape[1], 1) + 1
        for batch in batches:
            for is_forward, (src, dst) in ((True, endpoints), (False, endpoints[::-1])):
                order = np.argsort(src)
                offsets = sizes_to_offsets(np.bincount(src, minlength=len(node_ids)))
                targets = dst[order]
                biases = (
                    compute_link_biases(src, dst, len(node_ids))[order]
                    if of_links
                    else None
                )
                source_ids = batch["source"].to_numpy()[
                    batch["is_forward"].to_numpy(False) == is_forward
                ]
                sources = np.flatnonzero(np.isin(node_ids, source_ids))
                for start in range(0, len(sources), chunk_size):
                    indices, credits = _compute_credits(
                        offsets, targets, sources[start : start + chunk_size], biases
                    )
                    add_credits(
                        totals, order[indices] if of_links else indices, credits
                    )
        has_credit = totals[0] > 0
        yield dict(
            zip(
                [*key_columns, "total", "squares"],
                [*keys[:, has_credit], *totals[:, has_credit]],
            )
        )

    partitioned_searches = searches.repartition(
        searches.sparkSession.sparkContext.defaultParallelism, *_SEARCH_KEYS
    )
    return map_batches(
        partitioned_searches, search_partition, get_contributions_schema(of_links)
    )


@releases_working_tables
def shares_in_blocks(
    links: DataFrame, searches: DataFrame, of_links: bool
) -> DataFrame:
    """Search a graph of any size in blocks. The working tables hold a few thousand searches at a time."""
    num_blocks = max(round(links.count() / _BLOCK_LINKS), 1)
    graph = BlockedGraph.of(links, num_blocks, of_links)
    checkpoint = Checkpoint()
    totals = links.sparkSession.createDataFrame([], get_contributions_schema(of_links))
    num_batches = max(round(searches.count() / (2 * _SEARCHES_AT_ONCE)), 1)
    for batch_index in range(num_batches):
        batch = searches.filter(pmod(F.hash("source"), lit(num_batches)) == batch_index)
        with working_tables() as retain:
            totals = retain(
                checkpoint.save(
                    sum_contributions(totals.union(search_together(graph, batch)))
                )
            )
    return totals


def sum_contributions(shares: DataFrame) -> DataFrame:
    value_columns = "total", "squares"
    return shares.groupBy(shares.drop(*value_columns).columns).agg(
        *(F.sum(name).alias(name) for name in value_columns)
    )


def _compute_credits(
    offsets: np.ndarray,
    targets: np.ndarray,
    sources: np.ndarray,
    biases: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Run BFS from each source and return the visited nodes, or link indices into `targets`, with their credits.

    Node `i` links to `targets[offsets[i]:offsets[i + 1]]` (CSR format). Links are credited if `biases` is given.
    """
    num_nodes = len(offsets) - 1
    degrees = np.diff(offsets)
    frontier = roots = np.arange(len(sources)) * num_nodes + sources
    log_path_counts = np.full(len(sources) * num_nodes, -np.inf)
    levels = []
    log_path_counts[roots] = 0
    while len(frontier):
        nodes = frontier % num_nodes
        link_indices = concat_ranges(offsets[nodes], degrees[nodes])
        dst = np.repeat(frontier - nodes, degrees[nodes]) + targets[link_indices]
        is_unvisited = log_path_counts[dst] == -np.inf
        src = np.repeat(frontier, degrees[nodes])[is_unvisited]
        dst = dst[is_unvisited]
        np.logaddexp.at(log_path_counts, dst, log_path_counts[src])
        frontier = np.sort(dst)
        frontier = frontier[np.diff(frontier, prepend=-1) > 0]
        levels.append((link_indices[is_unvisited], src, dst, frontier))
    dependencies = np.zeros((DISTANCES, len(log_path_counts)))
    level_credits = []
    for hops, (link_indices, src, dst, level) in reversed(list(enumerate(levels, 1))):
        path_ratios = np.exp(log_path_counts[src] - log_path_counts[dst])
        downstream = dependencies.take(dst, axis=1)
        accumulate_dependencies(dependencies, src, path_ratios, downstream)
        if biases is not None:
            level_credits.append(
                (
                    link_indices,
                    path_ratios
                    * compute_link_credits(downstream, hops, biases[link_indices]),
                )
            )
        else:
            level_credits.append(
                (
                    level % num_nodes,
                    compute_node_credits(dependencies.take(level, axis=1), hops),
                )
            )
    return tuple(map(np.concatenate, zip(*level_credits)))
