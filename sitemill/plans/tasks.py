"""Helpers for running NumPy and Arrow code in Spark tasks with bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Mapping[str, object]
Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches. It must yield column mappings matching `schema`."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        release_memory()

    return df.mapInArrow(process_partition, spark_schema)


def stream_groups(
    df: DataFrame,
    key: str,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str,
    *order_by: str
) -> DataFrame:
    """Group by `key` and stream each group to `func` in batches, so groups need not fit in memory."""

    def process_partition(batches: Batches) -> Iterator[Columns]:
        chunks = (
            chunk for batch in batches for chunk in split_on_value_change(batch, key)
        )
        for _, group_batches in groupby(chunks, lambda chunk: chunk[key][0].as_py()):
            yield from func(group_batches)

    return map_batches(
        df.repartition(key).sortWithinPartitions(key, *order_by),
        process_partition,
        schema,
    )


def stream_cogroups(
    buffered_df: DataFrame,
    streamed_df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch, Batches], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """For each `key` in `streamed_df`, call `func` with all its buffered rows and its streamed batches.

    Unlike a regular cogroup, only the buffered side of each group has to fit in memory.
    """

    def process_group(chunks: Batches) -> Iterator[Columns]:
        buffered_arrays = []
        for chunk in chunks:
            boundary = chunk["is_passing"].false_count
            buffered_arrays.append(chunk["held"][:boundary])
            if boundary < len(chunk):
                streamed_batches = (
                    pa.RecordBatch.from_struct_array(batch["passing"])
                    for batch in chain([chunk[boundary:]], chunks)
                )
                yield from func(
                    pa.RecordBatch.from_struct_array(pa.concat_arrays(buffered_arrays)),
                    streamed_batches,
                )
                return

    left, right = (
        df.select(key, struct("*").alias(side))
        for side, df in (("held", buffered_df), ("passing", streamed_df))
    )
    combined = left.unionByName(right, allowMissingColumns=True).withColumn(
        "is_passing", isnull("held")
    )
    return stream_groups(combined, key, process_group, schema, "is_passing")


def split_on_value_change(batch: pa.RecordBatch, column: str) -> list[pa.RecordBatch]:
    """Split a batch into runs of consecutive rows with the same value in `column`."""
    run_ends = pc.run_end_encode(batch[column]).run_ends.to_pylist()
    return [batch[start:end] for start, end in pairwise([0, *run_ends])]


def iter_single_rows(batches: Iterable[pa.RecordBatch]) -> Batches:
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive slices of the given sizes, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `sizes`."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - sizes_to_offsets(sizes)[:-1], sizes
    )


def as_lists(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build an Arrow list array from consecutive slices of `values` with the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def rows_as_lists(matrix: np.ndarray) -> pa.Array:
    return as_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length numeric lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def pack(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Encode consecutive slices of `values` as binary values, which Spark transfers faster than lists."""
    offsets = pa.array(sizes_to_offsets(sizes) * values.itemsize, pa.int32()).buffers()[
        1
    ]
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, offsets, pa.py_buffer(values.tobytes())]
    )


def unpack(packed: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `pack` into the original values and sizes."""
    sizes = pc.binary_length(packed).to_numpy() // dtype.itemsize
    return (
        np.frombuffer(pa.concat_arrays([packed]).buffers()[2], dtype, sizes.sum()),
        sizes,
    )


def release_memory() -> None:
    """Free unused memory. In reused workers, the Arrow and NumPy allocators would each retain their peak."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
