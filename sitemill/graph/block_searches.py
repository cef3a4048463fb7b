"""Breadth-first searches over a block-partitioned graph, with one shuffle per forward or backward step.

Nodes are hash-partitioned into blocks. A block stores its incoming links as one tile per source block.
Backward searches run concurrently on a second set of blocks that stores the reversed links. Each task
handles one block and one lane (a subset of the search bundles). It keeps the block's links in memory
and streams the bundles one at a time. Tasks exchange these kinds of message:

- `tile`: the links from block `peer`; `route`: the local nodes that are the tails of a tile in `peer`.
- `leans`: the weighting bias of each link in a tile, for edge betweenness only.
- `level`: the local nodes just reached; `offer`: the part of `peer`'s level on its route to this block.
- `start`: the source nodes of a bundle; `seen`: the nodes its searches have visited so far.
- `onward`: the path dependencies that `peer` returns for an offer, with zeros omitted.
- `sums`: a task's running credit totals, for its block's nodes or for the links of the tile from `peer`.
- `credits`: the final totals; `names`: the matching node or link ids. For these, `turn` identifies the
  block or tile instead of a bundle, and `peer` distinguishes the lanes that produced the totals.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, count, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from sitemill.graph.bundles import (
    BUNDLE_SIZE,
    DISTANCES,
    Level,
    Tile,
    add_credits,
    expand_frontier,
    compute_node_credits,
    backpropagate_tile,
)
from sitemill.graph.leans import compute_node_reach
from sitemill.graph.links import with_endpoint_labels
from sitemill.plans.parcels import MESSAGE_SCHEMA, TaskMessage, dispatch_messages
from sitemill.plans.tasks import (
    Batches,
    Columns,
    split_on_value_change,
    map_batches,
    sizes_to_offsets,
    stream_groups,
)
from sitemill.plans.workspace import (
    Checkpoint,
    Journal,
    materialize,
    releases_working_tables,
)

# Sentinel `turn` for messages shared by all bundles.
_ALL_BUNDLES = -1
# A search visits most of its nodes in just two or three steps. Stagger the bundles in waves, one step apart,
# so that their peak steps don't all land in the same shuffle.
_NUM_WAVES = 8
_Messages = dict[str, dict[int, tuple[np.ndarray, ...]]]


@dataclass(frozen=True)
class BlockedGraph:
    """A partitioned graph, where `places` maps each linked node to its `block` and local index (`place`).

    `layout` holds the tile, route, leans and names messages. `blocks` is the block count per direction.
    """

    places: DataFrame
    layout: DataFrame
    blocks: int
    steps: "_Steps"

    @classmethod
    def of(cls, links: DataFrame, min_blocks: int, of_links: bool) -> "BlockedGraph":
        """Partition `links`, choosing block and lane counts so that each direction fully uses half the cores."""
        cores = max(links.sparkSession.sparkContext.defaultParallelism // 2, 1)
        n_blocks = next(
            n for n in count(min_blocks) if cores % n == 0 or n % cores == 0
        )
        steps = _Steps(max(cores // n_blocks, 1), of_links)
        if of_links:
            nodes = compute_node_reach(links)
        else:
            nodes = links.selectExpr("explode(array(src, dst)) AS node").distinct()
        nodes = nodes.withColumn(
            "block", pmod(xxhash64("node"), lit(n_blocks)).cast("int")
        )
        local_index = row_number().over(Window.partitionBy("block").orderBy("node")) - 1
        label = struct(*nodes.drop("node").columns, local_index.alias("place"))
        node_locations = materialize(nodes.select("node", label.alias("label")))

        def build_stack_args(
            tail: str, head: str, block_offset: int, bias_expr: str
        ) -> str:
            endpoints = (
                f"{end}_label.block + {block_offset}, {end}_label.place"
                for end in (tail, head)
            )
            return ", ".join(
                [*endpoints, f"src, dst, {bias_expr}" if of_links else head]
            )

        forward = build_stack_args(
            "src", "dst", 0, "dst_label.ahead - src_label.behind"
        )
        backward = build_stack_args(
            "dst", "src", n_blocks, "src_label.behind - dst_label.ahead"
        )
        edges = with_endpoint_labels(links, node_locations).selectExpr(
            f"stack(2, {forward}, {backward})"
        )
        edges = edges.toDF(
            "peer",
            "tail",
            "block",
            "head",
            *(["src", "dst", "lean"] if of_links else ["node"]),
        )
        layout = map_batches(
            edges.repartitionById(2 * n_blocks, "block"), steps.lay_out, MESSAGE_SCHEMA
        )
        return cls(node_locations, materialize(layout), n_blocks, steps)


def get_key_columns(of_links: bool) -> list[str]:
    return ["src", "dst"] if of_links else ["node"]


def get_contributions_schema(of_links: bool) -> str:
    return (
        "".join(f"{name} bigint, " for name in get_key_columns(of_links))
        + "total double, squares double"
    )


@releases_working_tables
def search_together(graph: BlockedGraph, searches: DataFrame) -> DataFrame:
    """Run a few thousand `searches` and sum the credits and their squares, with separate rows per direction."""
    steps = graph.steps
    n_tasks = 2 * graph.blocks * graph.steps.lanes
    lane_tasks = explode(sequence("task", col("task") + steps.lanes - 1))
    lane_layout = _filter_by_kind(graph.layout, "tile", "route", "leans").withColumn(
        "task", lane_tasks
    )

    sources = graph.places.join(
        broadcast(searches.distinct()), expr("node = source")
    ).selectExpr(
        f"label.block + if(is_forward, 0, {graph.blocks}) AS block",
        "label.place",
        "row_number() OVER (PARTITION BY is_forward ORDER BY node) AS number",
    )
    latest = stream_groups(sources, "block", steps.start, MESSAGE_SCHEMA)
    levels = []
    journal = Journal()
    while not levels or journal.metrics["open"]:
        inbox = _filter_by_kind(lane_layout, "tile", "route").union(
            _filter_by_kind(latest, "start", "seen", "offer")
        )
        outbox = dispatch_messages(inbox, n_tasks, partial(steps.advance, len(levels)))
        levels.append(
            latest := journal.append(
                outbox, open=count_if(col("kind").isin("start", "offer"))
            )
        )

    checkpoint = Checkpoint()
    for step in range(len(levels) - 1, 0, -1):
        inbox = _filter_by_kind(levels[step], "level").union(
            _filter_by_kind(levels[step - 1], "offer")
        )
        inbox = lane_layout.union(inbox).union(
            _filter_by_kind(latest, "onward", "sums")
        )
        latest = checkpoint.save(
            dispatch_messages(inbox, n_tasks, partial(steps.retreat, step))
        )
    credits = _filter_by_kind(latest, "credits").union(
        _filter_by_kind(graph.layout, "names")
    )
    return dispatch_messages(
        credits, n_tasks, steps.name_credits, get_contributions_schema(steps.of_links)
    )


@dataclass(frozen=True)
class _Steps:
    """Task-side handlers for each search phase. A task's id is `block * lanes + lane`."""

    lanes: int
    of_links: bool

    def lay_out(self, batches: Batches) -> Iterator[Columns]:
        """Build the layout messages for one block from the batches of its links."""
        if not (batches := list(filter(len, batches))):
            return
        edges = pa.concat_batches(batches)
        edges = edges.take(
            np.lexsort([edges[name].to_numpy() for name in ("head", "tail", "peer")])
        )
        block = edges["block"][0].as_py()
        for links in split_on_value_change(edges, "peer"):
            peer, (tails, degrees) = links["peer"][0].as_py(), np.unique(
                links["tail"], return_counts=True
            )
            tile = Tile(sizes_to_offsets(degrees), links["head"].to_numpy())
            yield TaskMessage(
                self._task(block, 0), _ALL_BUNDLES, "tile", peer, tile
            ).rows()
            yield TaskMessage(
                self._task(peer, 0), _ALL_BUNDLES, "route", block, (tails,)
            ).rows()
            if self.of_links:
                yield TaskMessage(
                    self._task(block, 0),
                    _ALL_BUNDLES,
                    "leans",
                    peer,
                    (links["lean"].to_numpy(),),
                ).rows()
                yield self._send(
                    block,
                    peer,
                    "names",
                    0,
                    (links["src"].to_numpy(), links["dst"].to_numpy()),
                )
        if not self.of_links:
            heads = edges["head"].to_numpy()
            ids = np.zeros(heads.max() + 1, np.int64)
            ids[heads] = edges["node"]
            yield self._send(block, block, "names", 0, (ids,))

    def start(self, batches: Batches) -> Iterator[Columns]:
        blocks, source_indices, search_ids = map(
            np.asarray, pa.concat_batches(list(batches)).columns
        )
        block, (bundles, bits) = int(blocks[0]), np.divmod(
            search_ids.astype(np.uint64) - 1, BUNDLE_SIZE
        )
        for bundle in np.unique(bundles).tolist():
            in_bundle = bundles == bundle
            yield self._send(
                block,
                bundle,
                "start",
                block,
                (source_indices[in_bundle], bits[in_bundle]),
            )

    def advance(
        self, step: int, task: int, messages: Iterator[TaskMessage]
    ) -> Iterator[Columns]:
        block = task // self.lanes
        size = 0
        shared = defaultdict(dict)
        for bundle, inbox in _group_by_bundle(messages, shared):
            if self._hops(step, bundle) < 0:
                yield self._send(block, bundle, "start", block, inbox["start"][block])
                continue
            size = size or 1 + max(
                arrays[-1].max()
                for by_peer in shared.values()
                for arrays in by_peer.values()
            )
            (visited,) = inbox["seen"].get(block, [np.zeros(size, np.uint64)])
            if inbox["start"]:
                source_indices, bits = inbox["start"][block]
                level = Level(
                    np.zeros_like(visited), np.ones(len(source_indices), np.uint8)
                )
                level.masks[source_indices] = 1 << bits
            else:
                frontiers = [
                    (Tile(*shared["tile"][peer]), Level(*payload))
                    for peer, payload in inbox["offer"].items()
                ]
                level = expand_frontier(frontiers, visited)
            yield self._send(block, bundle, "seen", block, (visited | level.masks,))
            if len(level.paths):
                yield self._send(block, bundle, "level", block, level)
                for peer, (route,) in shared["route"].items():
                    if len((payload := level.at(route)).paths):
                        yield self._send(peer, bundle, "offer", block, payload)

    def retreat(
        self, step: int, task: int, messages: Iterator[TaskMessage]
    ) -> Iterator[Columns]:
        (block, lane), shared, sums = divmod(task, self.lanes), defaultdict(dict), {}

        def get_or_init_sums(peer: int, size: int) -> np.ndarray:
            if peer not in sums:
                sums[peer] = (
                    np.array(shared["sums"].pop(peer))
                    if peer in shared["sums"]
                    else np.zeros((2, size))
                )
            return sums[peer]

        for bundle, inbox in _group_by_bundle(messages, shared):
            if (hops := self._hops(step, bundle)) < 1 or not inbox["level"]:
                continue
            level = Level(*inbox["level"][block])
            deps = np.zeros((DISTANCES, len(level.paths)), order="F")
            for peer, (has_successor, *packed_deps) in inbox.pop("onward", {}).items():
                cells = _select_flagged(
                    level.cells_at(*shared["route"][peer]), has_successor
                )
                for row, flags, values in zip(
                    deps, packed_deps[::2], packed_deps[1::2]
                ):
                    np.add.at(row, _select_flagged(cells, flags), values)
            if not self.of_links:
                nodes = np.repeat(
                    np.arange(len(level.masks)), np.bitwise_count(level.masks)
                )
                add_credits(
                    get_or_init_sums(block, len(level.masks)),
                    nodes,
                    compute_node_credits(deps, hops),
                )
            for peer, payload in inbox["offer"].items():
                tile = Tile(*shared["tile"][peer])
                link_sums = (
                    get_or_init_sums(peer, len(tile.heads)) if self.of_links else None
                )
                (biases,) = shared["leans"].get(peer, [None])
                has_successor, *rows = backpropagate_tile(
                    tile, Level(*payload), level, deps, hops, link_sums, biases
                )
                packed_deps = np.packbits(has_successor), *chain.from_iterable(
                    map(_pack_nonzero, rows)
                )
                yield self._send(peer, bundle, "onward", block, packed_deps)
        for peer, credits in (shared["sums"] | sums).items():
            if step > 1:
                yield TaskMessage(
                    task, _ALL_BUNDLES, "sums", peer, tuple(credits)
                ).rows()
            else:
                yield self._send(block, peer, "credits", lane, tuple(credits))

    def name_credits(
        self, _: int, messages: Iterator[TaskMessage]
    ) -> Iterator[Columns]:
        """Sum the credits and attach their ids. Kinds arrive alphabetically, so `names` follows its `credits`."""
        sums = 0
        for message in messages:
            if message.kind == "credits":
                sums += np.array(message.arrays)
                continue
            if np.any(sums):
                nonzero_indices = np.flatnonzero(sums[0])
                columns = [
                    column[nonzero_indices] for column in (*message.arrays, *sums)
                ]
                yield dict(
                    zip([*get_key_columns(self.of_links), "total", "squares"], columns)
                )
            sums = 0

    def _hops(self, step: int, bundle: int) -> int:
        """Return the bundle's search depth at `step`, which is negative until its wave starts."""
        return step - bundle // self.lanes % _NUM_WAVES

    def _task(self, block: int, turn: int) -> int:
        return block * self.lanes + turn % self.lanes

    def _send(
        self,
        block: int,
        turn: int,
        kind: str,
        peer: int,
        arrays: tuple[np.ndarray, ...],
    ) -> Columns:
        return TaskMessage(self._task(block, turn), turn, kind, peer, arrays).rows()


def _filter_by_kind(messages: DataFrame, *kinds: str) -> DataFrame:
    return messages.filter(col("kind").isin(*kinds))


def _pack_nonzero(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a packed bitmask of the nonzero positions, and the values at those positions."""
    is_nonzero = values != 0
    return np.packbits(is_nonzero), (
        values if is_nonzero.all() else values.compress(is_nonzero)
    )


def _select_flagged(values: np.ndarray, flags: np.ndarray) -> np.ndarray:
    is_selected = np.unpackbits(flags, count=len(values)).view(bool)
    return values if is_selected.all() else values.compress(is_selected)


def _group_by_bundle(
    messages: Iterator[TaskMessage], shared: _Messages
) -> Iterator[tuple[int, _Messages]]:
    """Yield each bundle with its arrays by kind and peer. Messages for all bundles arrive first and fill `shared`."""
    for bundle, group in groupby(messages, lambda message: message.turn):
        inbox = shared if bundle == _ALL_BUNDLES else defaultdict(dict)
        for message in group:
            inbox[message.kind][message.peer] = message.arrays
        if bundle != _ALL_BUNDLES:
            yield bundle, inbox
