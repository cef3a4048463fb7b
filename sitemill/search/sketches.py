"""Prune dissimilar pairs of sparse unit vectors within the task that generates them.

A sketch hashes a vector's words into slots and stores the L2 norm of each slot's weights, quantized to
one byte by rounding up. The dot product of two sketches is an upper bound on the cosine similarity of
their vectors, so pruning produces no false negatives.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, explode, lit, pmod, sequence

from sitemill.operators.joins import lookup_join, with_group_totals
from sitemill.operators.phrases import hash_words
from sitemill.plans.tasks import (
    Batches,
    Columns,
    map_batches,
    sizes_to_offsets,
    pack,
    concat_ranges,
    unpack,
)

_SLOTS, _LEVELS = 2**16, 255
_ENTRY_DTYPE = np.dtype([("slot", "<u2"), ("level", "u1")])
_ROUNDING_TOLERANCE = 1e-9


def pairs_with_cosine_bounds(
    blocking_keys: DataFrame, vectors: DataFrame, tile_size: int
) -> DataFrame:
    """Return each pair `head_a` < `head_b` once per shared `key`, with an upper `bound` on its cosine.

    `vectors` must contain every `head`, with a non-empty `entries` array of `word` and `weight`. One
    sketch is shuffled per shared key, and filtering on the bound drops pairs before they are shuffled.
    Rows with the same key are split into tiles of about `tile_size`, and each pair of tiles forms a
    separate comparison group (`meeting`).
    """
    shared_keys = with_group_totals(blocking_keys, ["key"], holders=count("*")).filter(
        "holders > 1"
    )
    n_tiles = ceil(col("holders") / tile_size).cast("int")
    tile = pmod(F.hash("head"), n_tiles)
    other_tile = explode(sequence(lit(0), n_tiles - 1))
    assignments = shared_keys.select(
        "head", "key", tile.alias("own"), other_tile.alias("other")
    ).selectExpr(
        "head",
        "xxhash64(key, least(own, other), greatest(own, other)) AS meeting",
        "int(sign(own - other)) AS side",
    )
    head_type = dict(blocking_keys.dtypes)["head"]
    assignments = lookup_join(
        assignments, _build_sketches(vectors, head_type).hint("merge"), "head"
    )
    sorted_groups = assignments.repartition("meeting").sortWithinPartitions(
        "meeting", "side"
    )
    schema = f"head_a {head_type}, head_b {head_type}, bound double"
    return map_batches(sorted_groups, partial(map, _compared), schema)


def _build_sketches(vectors: DataFrame, head_type: str) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        words = batch["word"].flatten().dictionary_encode()
        weights = batch["weight"].flatten().to_numpy()
        slots = (hash_words(words.dictionary) % _SLOTS).astype(np.int64)[
            words.indices.to_numpy()
        ]
        flat_indices = batch["word"].value_parent_indices().to_numpy() * _SLOTS + slots
        flat_indices, inverse = np.unique(flat_indices, return_inverse=True)
        entries = np.empty(len(flat_indices), _ENTRY_DTYPE)
        entries["slot"] = flat_indices % _SLOTS
        entries["level"] = np.ceil(
            np.sqrt(np.bincount(inverse, weights**2)) * _LEVELS
        ).clip(max=_LEVELS)
        return {
            "head": batch["head"],
            "sketch": pack(entries, np.bincount(flat_indices // _SLOTS)),
        }

    flat_vectors = vectors.select("head", "entries.word", "entries.weight")
    return map_batches(
        flat_vectors, partial(map, sketch_batch), f"head {head_type}, sketch binary"
    )


def _align_batches_to_groups(batches: Batches) -> Batches:
    """Rechunk sorted batches so that no comparison group spans a batch boundary."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        group_ids = rows["meeting"].to_numpy()
        if last_group_start := np.searchsorted(group_ids, group_ids[-1]):
            yield rows[:last_group_start]
        pending = [rows[last_group_start:]]
    yield from pending


def _compared(rows: pa.RecordBatch) -> Columns:
    """Compute cosine upper bounds for the pairs in each comparison group.

    Within a tile, each row is paired with the rows after it. Across two tiles, side -1 is paired with side 1.
    """
    group_ids = rows["meeting"].to_numpy()
    sides = rows["side"].to_numpy()
    ends = np.searchsorted(group_ids, group_ids, "right")
    right_offsets = sizes_to_offsets(sides > 0)
    indices = np.arange(len(rows))
    starts = np.where(
        sides == 0, indices + 1, ends - (right_offsets[ends] - right_offsets[indices])
    )
    entries, sizes = unpack(rows["sketch"], _ENTRY_DTYPE)
    slots = entries["slot"].astype(np.intp)
    weights = entries["level"] / _LEVELS
    offsets = sizes_to_offsets(sizes)
    dense_sketch = np.zeros(_SLOTS)
    products = [np.zeros(0)]
    n_pairs = np.where(sides <= 0, ends - starts, 0)
    for i in np.flatnonzero(n_pairs):
        left = slice(offsets[i], offsets[i + 1])
        boundaries = offsets[starts[i] : ends[i] + 1]
        right = slice(boundaries[0], boundaries[-1])
        dense_sketch[slots[left]] = weights[left]
        products.append(
            np.add.reduceat(
                dense_sketch[slots[right]] * weights[right],
                boundaries[:-1] - boundaries[0],
            )
        )
        dense_sketch[slots[left]] = 0
    pair_ids = rows["head"].take(np.repeat(indices, n_pairs)), rows["head"].take(
        concat_ranges(starts, n_pairs)
    )
    upper_bounds = np.concatenate(products) + _ROUNDING_TOLERANCE
    return {
        "head_a": pc.min_element_wise(*pair_ids),
        "head_b": pc.max_element_wise(*pair_ids),
        "bound": upper_bounds,
    }
