"""Bit-parallel breadth-first search (BFS): frontier expansion and backward dependency accumulation.

A bundle holds up to 64 searches, each with one bit in a mask, so a link is scanned once for all of them.
A cell is a set bit, that is, a (node, search) pair. Cell values are ordered by node, then by bit.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from sitemill.graph.leans import compute_source_weights
from sitemill.plans.tasks import sizes_to_offsets, concat_ranges

BUNDLE_SIZE = 64
# Dependencies have one row per target distance (1, 2, ...). The last row also covers all greater distances.
DISTANCES = 3
_LOWER_BIT_MASKS = (
    np.uint64(1) << np.arange(BUNDLE_SIZE, dtype=np.uint64)
) - np.uint64(1)
_MASK_BATCH_SIZE = 4_096


class Tile(NamedTuple):
    """Links in compressed sparse row (CSR) format: tail `i` links to `heads[starts[i]:starts[i + 1]]`."""

    starts: np.ndarray
    heads: np.ndarray


class Level(NamedTuple):
    """A BFS level: masks of the searches that reach each node at this depth, and shortest-path counts per cell.

    `paths` holds unsigned integers while the counts fit, and their logarithms otherwise.
    """

    masks: np.ndarray
    paths: np.ndarray

    def at(self, nodes: np.ndarray) -> "Level":
        """Return the level restricted to `nodes`, which must be in ascending order."""
        return Level(self.masks[nodes], self.paths.take(self.cells_at(nodes)))

    def cells_at(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of the cells that belong to `nodes`."""
        nodes = nodes.compress((self.masks != 0).take(nodes))
        return concat_ranges(
            _get_cell_offsets(self.masks, nodes),
            np.bitwise_count(self.masks[nodes]).astype(np.intp),
        )


class ActiveLinks:
    """The links of a tile that at least one search traverses, meaning its bit is set at both endpoints."""

    def __init__(self, tile: Tile, tail_masks: np.ndarray, head_masks: np.ndarray):
        tails = np.flatnonzero(tail_masks != 0)
        degrees = tile.starts[tails + 1] - tile.starts[tails]
        links, tails = concat_ranges(tile.starts[tails], degrees), np.repeat(
            tails, degrees
        )
        heads = tile.heads[links].astype(np.intp)
        masks = tail_masks[tails] & head_masks[heads]
        active = np.flatnonzero(masks != 0)
        self.links, self.tails, self.heads, self.masks = (
            a[active] for a in (links, tails, heads, masks)
        )

    def steps(
        self, tail_masks: np.ndarray, head_masks: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (index into `links`, tail cell, head cell), one entry per search and traversed link."""
        return _iter_cell_batches(
            self.masks, (tail_masks, self.tails), (head_masks, self.heads)
        )


def expand_frontier(
    frontiers: Sequence[tuple[Tile, Level]], visited: np.ndarray
) -> Level:
    """Compute the next BFS level from pairs of a tile and the current level at its tails."""
    active_by_tile = [
        ActiveLinks(tile, level.masks, ~visited) for tile, level in frontiers
    ]
    masks = np.zeros_like(visited)
    for active in active_by_tile:
        np.bitwise_or.at(masks, active.heads, active.masks)
    are_counts = all(_are_counts(level.paths) for _, level in frontiers)
    add, identity = (np.add, 0.0) if are_counts else (np.logaddexp, -np.inf)
    paths = np.full(np.bitwise_count(masks).sum(), identity)
    for active, (_, level) in zip(active_by_tile, frontiers):
        tail_paths = level.paths if are_counts else _to_log_counts(level.paths)
        for _, tails, heads in active.steps(level.masks, masks):
            add.at(paths, heads, tail_paths[tails].astype(float))
    if are_counts:
        max_count = int(paths.max(initial=0))
        paths = (
            paths.astype(np.min_scalar_type(max_count))
            if max_count < 2**32
            else np.log(paths)
        )
    return Level(masks, paths)


def backpropagate_tile(
    tile: Tile,
    prev_level: Level,
    level: Level,
    deps: np.ndarray,
    hops: int,
    link_sums: np.ndarray | None,
    biases: np.ndarray | None = None,
) -> tuple[np.ndarray, ...]:
    """Return a mask of the `prev_level` cells that reach `level` through `tile`, then their dependency rows.

    If `link_sums` and the links' `biases` are given, add the link credits and their squares to the two rows
    of `link_sums`. `deps` is fastest to read in column-major order, where each cell's values are contiguous.
    """
    active = ActiveLinks(tile, prev_level.masks, level.masks)
    deps_by_cell = np.ascontiguousarray(deps.T)
    prev_deps = np.zeros((DISTANCES, len(prev_level.paths)))
    for link_indices, tails, heads in active.steps(prev_level.masks, level.masks):
        ratios = _path_count_ratios(
            prev_level.paths.take(tails), level.paths.take(heads)
        )
        head_deps = deps_by_cell.take(heads, axis=0).T
        accumulate_dependencies(prev_deps, tails, ratios, head_deps)
        if link_sums is not None:
            links = active.links[link_indices]
            add_credits(
                link_sums,
                links,
                ratios * compute_link_credits(head_deps, hops, biases.take(links)),
            )
    has_successor = prev_deps[0] != 0
    return has_successor, *prev_deps.compress(has_successor, axis=1)


def accumulate_dependencies(
    deps: np.ndarray, tails: np.ndarray, ratios: np.ndarray, head_deps: np.ndarray
) -> None:
    """Add to `deps`, in place, each tail's fraction of the paths to its head and to the targets beyond it."""
    for row, targets in zip(deps, [1, *head_deps[:-2], head_deps[-2] + head_deps[-1]]):
        np.add.at(row, tails, ratios * targets)


def compute_node_credits(deps: np.ndarray, hops: int) -> np.ndarray:
    """Credit nodes at depth `hops` in full for targets nearer than the source, and by half for equally near ones."""
    distance = min(hops, DISTANCES)
    return deps[: distance - 1].sum(axis=0) + deps[distance - 1] / 2


def compute_link_credits(
    head_deps: np.ndarray, hops: int, biases: np.ndarray
) -> np.ndarray:
    """Credit links at depth `hops` for their heads and the targets beyond, each scaled by the source weight."""
    head_weight, *weights = compute_source_weights(biases, hops - 1, DISTANCES)
    return sum(map(np.multiply, weights, head_deps), head_weight)


def add_credits(sums: np.ndarray, indices: np.ndarray, credits: np.ndarray) -> None:
    np.add.at(sums[0], indices, credits)
    np.add.at(sums[1], indices, credits**2)


def _iter_cell_batches(
    active_masks: np.ndarray, *sides: tuple[np.ndarray, np.ndarray]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each set bit's index in `active_masks` and its cell on each side, in cache-sized batches.

    Each side is a pair: the masks of all its nodes, and the node that each active mask belongs to.
    """
    sides = [(masks[nodes], _get_cell_offsets(masks, nodes)) for masks, nodes in sides]
    for offset in range(0, len(active_masks), _MASK_BATCH_SIZE):
        bits = np.unpackbits(
            active_masks[offset : offset + _MASK_BATCH_SIZE].view(np.uint8),
            bitorder="little",
        )
        bits = np.flatnonzero(bits.view(bool))
        indices, lower_bits = (
            offset + bits // BUNDLE_SIZE,
            _LOWER_BIT_MASKS[bits & (BUNDLE_SIZE - 1)],
        )
        yield indices, *(
            starts[indices] + np.bitwise_count(masks[indices] & lower_bits)
            for masks, starts in sides
        )


def _get_cell_offsets(masks: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the offset of each node's first cell. All `nodes` must have a bit set in `masks`."""
    reached = np.flatnonzero(masks != 0)
    starts = np.empty(len(masks), np.intp)
    starts[reached] = sizes_to_offsets(np.bitwise_count(masks[reached]))[:-1]
    return starts[nodes]


def _are_counts(paths: np.ndarray) -> bool:
    return paths.dtype.kind == "u"


def _to_log_counts(paths: np.ndarray) -> np.ndarray:
    return np.log(paths, dtype=float) if _are_counts(paths) else paths


def _path_count_ratios(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    if _are_counts(numerator) and _are_counts(denominator):
        return numerator / denominator
    return np.exp(_to_log_counts(numerator) - _to_log_counts(denominator))
