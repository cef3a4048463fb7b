"""Working on texts inside tasks, in pieces of a bounded size."""

import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from sitemill.plans.tasks import Columns, map_batches, sizes_to_offsets, release_memory

CHUNK_BYTES = 4 * 1024**2


def map_chunks(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: StructType | str,
    sized_by: str = "text",
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Like `map_batches`, but `compute` gets one piece of whole rows at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for piece in iter_chunks(batches, sized_by, piece_bytes):
            yield from compute(piece)

    return map_batches(rows, run, schema)


def score_in_chunks(score: Callable[[pa.Array], np.ndarray], text: Column) -> Column:
    """The number that `score` gives each text, when it gets one piece of whole texts at a time."""

    @arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        found = np.concatenate([score(texts[piece]) for piece in chunk_slices(texts)])
        release_memory()
        return pa.array(found)

    return scores(text)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], sized_by: str, piece_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[piece] for piece in chunk_slices(batch[sized_by], piece_bytes)
        )
        release_memory()


def chunk_slices(values: pa.Array, piece_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Cut strings into stretches that exceed `piece_bytes` by less than their last one."""
    return slice_by_size(pc.binary_length(values).fill_null(0).to_numpy(), piece_bytes)


def slice_by_size(sizes: np.ndarray, most: int) -> list[slice]:
    """Cut things of these sizes into stretches that exceed `most` by less than their last one."""
    _, firsts = np.unique(sizes_to_offsets(sizes)[:-1] // most, return_index=True)
    return [
        slice(start, end) for start, end in pairwise([*firsts.tolist(), len(sizes)])
    ]


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def rows_to_chunks(rows: Iterable[Mapping[str, object]]) -> Iterator[Columns]:
    """Gather single rows into columns, about `PIECE_BYTES` of strings at a time."""
    columns, size = defaultdict(list), 0
    for row in rows:
        for name, value in row.items():
            columns[name].append(value)
            size += sys.getsizeof(value)
        if size >= CHUNK_BYTES:
            yield columns
            columns, size = defaultdict(list), 0
    if columns:
        yield columns


def column_definition(rows: DataFrame, name: str) -> str:
    """A column's name and type, for the schema of a function that passes it on."""
    return f"{name} {rows.schema[name].dataType.simpleString()}"
