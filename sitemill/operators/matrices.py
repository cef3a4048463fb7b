"""Tree-reduce a DataFrame to one small matrix, so no task or driver merges more than a few partial results."""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from sitemill.plans.tasks import (
    Batches,
    Columns,
    map_batches,
    pack,
    iter_single_rows,
    unpack,
)
from sitemill.plans.workspace import Checkpoint, working_tables

_FAN_IN = 16
_MATRIX_DTYPE = np.dtype("<f8")


def reduce_to_matrix(
    rows: DataFrame,
    summarize: Callable[[pa.RecordBatch], np.ndarray],
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add,
) -> np.ndarray:
    """Apply `summarize` to each non-empty batch and `merge` the results in arbitrary order."""

    def merge_and_pack(matrices: Iterator[np.ndarray]) -> Iterator[Columns]:
        for first in matrices:
            matrix = reduce(merge, matrices, first).astype(_MATRIX_DTYPE)
            yield {"width": [matrix.shape[1]], "values": pack(matrix, [matrix.size])}

    def unpack_matrices(batches: Batches) -> Iterator[np.ndarray]:
        return (
            unpack(row["values"], _MATRIX_DTYPE)[0].reshape(-1, row["width"][0].as_py())
            for row in iter_single_rows(batches)
        )

    schema = "width int, values binary"
    checkpoint = Checkpoint()
    partials = map_batches(
        rows, lambda batches: merge_and_pack(map(summarize, batches)), schema
    )
    with working_tables():
        while True:
            partials = checkpoint.save(partials, matrices=count("*"))
            if checkpoint.metrics["matrices"] <= _FAN_IN:
                return reduce(
                    merge,
                    unpack_matrices(partials.toArrow().sort_by("values").to_batches()),
                )
            repartitioned = partials.repartition(
                -(-checkpoint.metrics["matrices"] // _FAN_IN)
            )
            partials = map_batches(
                repartitioned,
                lambda batches: merge_and_pack(unpack_matrices(batches)),
                schema,
            )
