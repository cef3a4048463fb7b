"""Persisted inverted file index with product quantization (IVF-PQ) for large batch nearest-neighbour search.

Queries in the same cell probe mostly the same inverted lists, so they are grouped by cell into blocks of
similar size. The lists, a twelfth the size of their vectors, are shuffled to the blocks, which avoids
replicating a query for every list it probes. Each task streams the lists for its block and keeps a shortlist
per query. The shortlisted vectors are then fetched once per block and reranked by exact cosine similarity.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from sitemill.operators.joins import salted_lookup_join
from sitemill.operators.ranking import top_per_group
from sitemill.plans.sizing import repartition_for_write, repartition_if_small
from sitemill.plans.tasks import (
    Batches,
    Columns,
    as_lists,
    as_matrix,
    split_on_value_change,
    map_batches,
    sizes_to_offsets,
    pack,
    concat_ranges,
    rows_as_lists,
    iter_single_rows,
    stream_cogroups,
    unpack,
)
from sitemill.plans.workspace import materialize, releases_working_tables
from sitemill.sources.model_files import (
    get_latest_version_path,
    create_next_version,
    read_model,
    write_model,
)
from sitemill.vectors.quantizer import (
    Quantizer,
    proximity_scores,
    in_chunks,
    find_nearest_centroids,
)
from sitemill.vectors.usable import Vectors, unit_vectors

NEIGHBOURS_SCHEMA = "vec_id bigint, place int, neighbour_id bigint, similarity double"

_INVERTED_LISTS_SCHEMA = "cell int, ids binary, codes binary"
_SHORTLISTS_SCHEMA = (
    "block bigint, vec_id bigint, unit binary, ids binary, candidates array<bigint>"
)
_ID = np.dtype("<i8")
_CODE = np.dtype("u1")
_DOUBLE = np.dtype("<f8")
_TRAINING_ROWS_PER_CELL = 8
_NUMBERS_PER_BLOCK = 2**20
_PROBES_PER_BLOCK = 2**21
_BLOCKS_PER_CORE = 4


@dataclass
class InvertedFile:
    """A `k`-nearest-neighbour index over `count` `vectors`, with inverted `lists` of codes for the `filled_cells`."""

    quantizer: Quantizer
    vectors: DataFrame
    lists: DataFrame
    filled_cells: np.ndarray
    count: int
    k: int

    @property
    def length(self) -> int:
        return self.quantizer.centres.shape[1]

    @releases_working_tables
    def search(self, queries: DataFrame, probes: int, shortlist: int) -> DataFrame:
        """Return the approximate `k` nearest neighbours of each query (`vec_id`, `vector`), excluding its own id.

        Each query scans the lists of its `probes` nearest cells, and the top `shortlist` candidates are
        reranked. Both values are raised as needed to return `k` results. The similarities are exact.
        """
        quantizer, filled_cells, probes = (
            self.quantizer,
            self.filled_cells,
            max(probes, self.k + 1),
        )

        def assign_probe_cells(batch: pa.RecordBatch) -> Columns:
            cells = filled_cells[
                find_nearest_centroids(
                    unit_vectors(batch), quantizer.centres[filled_cells], probes
                )
            ]
            return {
                "vec_id": batch["vec_id"],
                "vector": batch["vector"],
                "cells": rows_as_lists(cells),
            }

        query_schema = f"vec_id bigint, vector {dict(queries.dtypes)['vector']}"
        routed = map_batches(
            repartition_if_small(queries, "vec_id"),
            partial(map, assign_probe_cells),
            f"{query_schema}, cells array<int>",
        )
        routed = materialize(routed.withColumn("home", col("cells")[0]))
        max_block_size = (
            min(
                _NUMBERS_PER_BLOCK // self.length,
                _PROBES_PER_BLOCK // min(probes, len(filled_cells)),
            )
            + 1
        )
        min_blocks = (
            _BLOCKS_PER_CORE * queries.sparkSession.sparkContext.defaultParallelism
        )
        # Safe to collect: at most one row per quantizer cell, regardless of the number of queries.
        cell_counts = (
            routed.groupBy("home")
            .agg(F.count("*").alias("queries"))
            .toArrow()
            .sort_by("home")
        )
        offsets = sizes_to_offsets(cell_counts["queries"].to_numpy())
        block_size = min(offsets[-1] // min_blocks + 1, max_block_size)
        cell_counts = queries.sparkSession.createDataFrame(
            cell_counts.append_column("before", pa.array(offsets[:-1]))
        )
        block = expr(
            f"(before + pmod(xxhash64(vec_id), queries)) DIV {block_size} AS block"
        )
        blocks = routed.join(broadcast(cell_counts), "home").select(
            block, "vec_id", "vector", "cells"
        )

        scan_lists = partial(_build_shortlists, quantizer, max(shortlist, self.k))
        lists = _fetch_rows_by_block(blocks, "cells", self.lists, "cell")
        blocks = materialize(
            stream_cogroups(blocks, lists, "block", scan_lists, _SHORTLISTS_SCHEMA)
        )
        dtype = np.dtype(
            "<f4" if dict(self.vectors.dtypes)["vector"] == "array<float>" else "<f8"
        )
        candidates = _fetch_rows_by_block(
            blocks, "candidates", _pack_vectors(self.vectors, dtype), "vec_id"
        )
        rerank = partial(_rerank_candidates, self.k, dtype)
        return materialize(
            stream_cogroups(
                blocks.drop("candidates"),
                candidates,
                "block",
                rerank,
                NEIGHBOURS_SCHEMA,
            )
        )

    def probes_needed(self, queries: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
        """Return how many lists each query must probe to find the neighbour in the same row. Expects unit vectors."""
        centroids = self.quantizer.centres[self.filled_cells]
        probe_counts = []
        for rows in in_chunks(np.arange(len(queries)), len(centroids)):
            scores = proximity_scores(queries[rows], centroids)
            probe_counts.append(
                (
                    scores
                    >= np.take_along_axis(
                        scores, find_nearest_centroids(neighbours[rows], centroids), 1
                    )
                ).sum(axis=1)
            )
        return np.concatenate(probe_counts)


class VectorIndex(InvertedFile):
    """The latest index version in `path`. Each version is a full, immutable build."""

    def __init__(self, spark: SparkSession, path: str):
        version_path = get_latest_version_path(spark, path)
        model = read_model(spark, f"{version_path}/quantizer.json")
        super().__init__(
            Quantizer(model["centres"], model["codebooks"]),
            spark.read.parquet(f"{version_path}/vectors"),
            spark.read.schema(_INVERTED_LISTS_SCHEMA).parquet(f"{version_path}/lists"),
            np.array(model["filled_cells"]),
            model["count"],
            model["k"],
        )

    @classmethod
    def build(
        cls,
        vectors: Vectors,
        path: str,
        k: int = 10,
        training_rows: int = 100_000,
        seed: int = 0,
    ) -> "VectorIndex":
        """Build an index and write it as the next version in `path`. Requires at least one vector."""
        spark = vectors.rows.sparkSession
        quantizer = fit_quantizer(vectors, training_rows, seed)
        with create_next_version(spark, path) as version_path:
            vectors.rows.write.parquet(f"{version_path}/vectors")
            stored_vectors = spark.read.schema(vectors.rows.schema).parquet(
                f"{version_path}/vectors"
            )
            entries = encode_vectors(
                with_content_hash(repartition_if_small(stored_vectors, "vec_id")),
                quantizer,
                ["vec_id", "content"],
            )
            build_inverted_lists(entries, k).write.parquet(f"{version_path}/lists")
            cells = (
                spark.read.schema(_INVERTED_LISTS_SCHEMA)
                .parquet(f"{version_path}/lists")
                .select("cell")
                .distinct()
                .collect()
            )
            metadata = {
                "k": k,
                "count": vectors.count,
                "filled_cells": sorted(cell for (cell,) in cells),
            }
            write_model(
                spark, f"{version_path}/quantizer.json", {**vars(quantizer), **metadata}
            )
        return cls(spark, path)


class TopKBuffer:
    """Tracks the top `size` scores and their ids for each query.

    Each query buffers up to twice that many and is only pruned on overflow. The lowest retained score
    then becomes a threshold that rejects nearly all later scores with a single comparison.
    """

    def __init__(self, query_ids: np.ndarray, size: int):
        self._query_ids, self._size = query_ids, size
        self._scores = np.full((len(query_ids), 2 * size), -np.inf)
        self._ids = np.zeros((len(query_ids), 2 * size), _ID)
        self._bars = np.full(len(query_ids), -np.inf)
        self._used = np.zeros(len(query_ids), np.int64)

    def offer(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Add `ids` as candidates for the queries in `rows`, skipping self-matches."""
        above_threshold = np.flatnonzero(
            scores > self._bars[rows, None].astype(scores.dtype)
        )
        query_idx, candidate_idx = np.divmod(above_threshold, len(ids))
        is_full = (
            self._used[rows] + np.bincount(query_idx, minlength=len(rows))
            > 2 * self._size
        )
        self._pick(rows[is_full], ids, scores[is_full])
        should_append = ~is_full[query_idx] & (
            self._query_ids[rows[query_idx]] != ids[candidate_idx]
        )
        query_idx = query_idx[should_append]
        candidate_idx = candidate_idx[should_append]
        counts = np.bincount(query_idx, minlength=len(rows))
        slots = rows[query_idx], concat_ranges(self._used[rows], counts)
        self._scores[slots], self._ids[slots] = (
            scores[query_idx, candidate_idx],
            ids[candidate_idx],
        )
        self._used[rows] += counts

    def result(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ids and scores for each query, unsorted. Empty slots have a score of -inf."""
        return self._best_of(self._ids, self._scores)

    def _pick(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        scores = np.where(self._query_ids[rows, None] == ids, -np.inf, scores)
        candidate_ids = np.hstack([self._ids[rows], np.broadcast_to(ids, scores.shape)])
        ids, scores = self._best_of(
            candidate_ids, np.hstack([self._scores[rows], scores])
        )
        self._ids[rows, : self._size], self._scores[rows, : self._size] = ids, scores
        self._scores[rows, self._size :] = -np.inf
        self._bars[rows], self._used[rows] = scores.min(axis=1), self._size

    def _best_of(
        self, ids: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        top_idx = np.argpartition(scores, -self._size, axis=1)[:, -self._size :]
        return np.take_along_axis(ids, top_idx, 1), np.take_along_axis(
            scores, top_idx, 1
        )


def fit_quantizer(vectors: Vectors, training_rows: int, seed: int = 0) -> Quantizer:
    """Fit a quantizer with about sqrt(`vectors.count`) cells on a sample of at most `training_rows`."""
    sample = unit_vectors(vectors.sample(training_rows, seed))
    return Quantizer.fit(
        sample,
        min(isqrt(vectors.count), len(sample) // _TRAINING_ROWS_PER_CELL + 1),
        seed,
    )


def with_content_hash(vectors: DataFrame) -> DataFrame:
    return vectors.withColumn("content", xxhash64("vector"))


def encode_vectors(
    vectors: DataFrame, quantizer: Quantizer, passthrough_cols: list[str]
) -> DataFrame:
    """Encode each `vector` as a `cell` and `codes`, keeping `passthrough_cols`.

    `off_centre` is the squared distance between the normalized vector and its cell's centroid.
    """

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        normalized = unit_vectors(batch)
        cells, codes = quantizer.encode(normalized)
        return {
            **{name: batch[name] for name in passthrough_cols},
            "cell": cells,
            "codes": pack(codes, np.full(len(batch), codes.shape[1])),
            "off_centre": ((normalized - quantizer.centres[cells]) ** 2).sum(axis=1),
        }

    passthrough_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in vectors.select(*passthrough_cols).dtypes
    )
    schema = f"{passthrough_schema}, cell int, codes binary, off_centre double"
    return map_batches(vectors, partial(map, encode_batch), schema)


def build_inverted_lists(entries: DataFrame, k: int) -> DataFrame:
    """Pack the `ids` and `codes` of each `cell` into an inverted list, which may span multiple rows.

    At most `k + 1` copies of a vector are kept, since no query can use more. This avoids scanning
    large groups of duplicates.
    """

    def pack_lists(batches: Batches) -> Iterator[Columns]:
        for cell_entries in (
            run for batch in batches for run in split_on_value_change(batch, "cell")
        ):
            ids = cell_entries["vec_id"].to_numpy()
            codes = unpack(cell_entries["codes"], _CODE)[0]
            yield {
                "cell": cell_entries["cell"][:1],
                "ids": pack(ids, [len(ids)]),
                "codes": pack(codes, [len(codes)]),
            }

    entries = entries.select("vec_id", "content", "cell", "codes")
    entries = top_per_group(entries, ["content", "codes"], ["vec_id"], k + 1)
    return map_batches(
        repartition_for_write(entries, "cell").sortWithinPartitions("cell", "vec_id"),
        pack_lists,
        _INVERTED_LISTS_SCHEMA,
    )


def _pack_vectors(vectors: DataFrame, number: np.dtype) -> DataFrame:
    """Serialize each `vector` as one binary value to avoid per-element conversion of every copy."""

    def pack_batch(batch: pa.RecordBatch) -> Columns:
        matrix = as_matrix(batch["vector"]).astype(number)
        return {
            "vec_id": batch["vec_id"],
            "vector": pack(matrix, np.full(len(matrix), matrix.shape[1])),
        }

    return map_batches(
        vectors, partial(map, pack_batch), "vec_id bigint, vector binary"
    )


def _fetch_rows_by_block(
    blocks: DataFrame, keys_col: str, lookup_df: DataFrame, key: str
) -> DataFrame:
    """Return each row of `lookup_df` once per `block` whose queries reference its `key` in `keys_col`."""

    def explode_distinct_keys(batch: pa.RecordBatch) -> Columns:
        block_ids = batch["block"].take(batch[keys_col].value_parent_indices())
        pairs = pa.table({"block": block_ids, key: batch[keys_col].flatten()})
        pairs = pairs.group_by(pairs.column_names, use_threads=False).aggregate([])
        return {name: pairs[name].combine_chunks() for name in pairs.column_names}

    schema = f"block bigint, {key} {dict(lookup_df.dtypes)[key]}"
    block_keys = map_batches(
        blocks.select("block", keys_col), partial(map, explode_distinct_keys), schema
    )
    return salted_lookup_join(
        materialize(block_keys.distinct()), lookup_df, [key], ["block"]
    )


def _build_shortlists(
    quantizer: Quantizer, size: int, queries: pa.RecordBatch, lists: Batches
) -> Iterator[Columns]:
    normalized = unit_vectors(queries)
    query_vectors = normalized.astype(np.float32)
    probe_cells = as_matrix(queries["cells"])
    order = np.argsort(probe_cells, axis=None)
    top_k = TopKBuffer(queries["vec_id"].to_numpy(), size)
    cells = probe_cells.ravel()[order]
    query_idx = order // probe_cells.shape[1]
    for list_row in iter_single_rows(lists):
        cell = list_row["cell"][0].as_py()
        ids = unpack(list_row["ids"], _ID)[0]
        decoded = quantizer.decode(
            cell, unpack(list_row["codes"], _CODE)[0].reshape(len(ids), -1)
        )
        for rows in in_chunks(
            query_idx[slice(*np.searchsorted(cells, [cell, cell + 1]))], len(ids) + size
        ):
            top_k.offer(rows, ids, proximity_scores(query_vectors[rows], decoded))
    ids, scores = top_k.result()
    is_filled = np.isfinite(scores)
    ids, sizes = ids[is_filled], is_filled.sum(axis=1)
    yield {
        "block": queries["block"],
        "vec_id": queries["vec_id"],
        "unit": pack(
            normalized.astype(_DOUBLE), np.full(len(normalized), normalized.shape[1])
        ),
        "ids": pack(ids, sizes),
        "candidates": as_lists(ids, sizes),
    }


def _rerank_candidates(
    k: int, number: np.dtype, queries: pa.RecordBatch, candidates: Batches
) -> Iterator[Columns]:
    query_vectors = unpack(queries["unit"], _DOUBLE)[0].reshape(len(queries), -1)
    ids, sizes = unpack(queries["ids"], _ID)
    query_idx = np.repeat(np.arange(len(queries)), sizes)[np.argsort(ids)]
    ids, similarities = np.sort(ids), np.empty(len(ids))
    for batch in candidates:
        candidate_vectors = (
            unpack(batch["vector"], number)[0]
            .reshape(len(batch), -1)
            .astype(np.float64)
        )
        candidate_vectors /= np.linalg.norm(candidate_vectors, axis=1, keepdims=True)
        starts, ends = (
            np.searchsorted(ids, batch["vec_id"], side) for side in ("left", "right")
        )
        pairs = np.column_stack(
            [
                concat_ranges(starts, ends - starts),
                np.repeat(np.arange(len(batch)), ends - starts),
            ]
        )
        for pair_idx, rows in (
            chunk.T for chunk in in_chunks(pairs, query_vectors.shape[1])
        ):
            similarities[pair_idx] = np.vecdot(
                query_vectors[query_idx[pair_idx]], candidate_vectors[rows]
            ).clip(-1, 1)
    order = np.lexsort((ids, -similarities, query_idx))
    ranks = (
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) + 1
    )
    top_idx = order[ranks <= k]
    yield {
        "vec_id": queries["vec_id"].take(query_idx[top_idx]),
        "place": ranks[ranks <= k],
        "neighbour_id": ids[top_idx],
        "similarity": similarities[top_idx],
    }
