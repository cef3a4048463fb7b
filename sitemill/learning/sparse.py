"""Sparse vectors as NumPy arrays, for the tasks that learn from them."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sitemill.plans.tasks import sizes_to_offsets

_ROW_BATCH_SIZE = 500


@dataclass(frozen=True)
class SparseRows:
    """Rows of `sizes` entries, at least one each. An entry is one of the `values` in one of the `columns`."""

    sizes: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch | pa.Table) -> "SparseRows":
        """From the lists `indices` and `values`."""
        entries = (
            pc.list_flatten(rows[name]).to_numpy() for name in ("indices", "values")
        )
        return cls(pc.list_value_length(rows["values"]).to_numpy(), *entries)

    @classmethod
    def in_chunks(cls, rows: pa.RecordBatch) -> Iterator["SparseRows"]:
        return (
            cls.of(rows.slice(start, _ROW_BATCH_SIZE))
            for start in range(0, len(rows), _ROW_BATCH_SIZE)
        )

    def per_row(self, of_entries: np.ndarray) -> np.ndarray:
        """The sum over each row's entries."""
        return np.add.reduceat(of_entries, sizes_to_offsets(self.sizes)[:-1])

    def per_entry(self, of_rows: np.ndarray) -> np.ndarray:
        return np.repeat(of_rows, self.sizes, axis=0)

    def per_column(self, of_entries: np.ndarray, width: int) -> np.ndarray:
        """From a matrix with a row for each entry, the sums over each of `width` columns."""
        return np.column_stack(
            [np.bincount(self.columns, amounts, width) for amounts in of_entries.T]
        )

    def times(self, matrix: np.ndarray) -> np.ndarray:
        return self.per_row(self.values[:, None] * matrix[self.columns])

    def transposed_times(self, matrix: np.ndarray, width: int) -> np.ndarray:
        return self.per_column(self.values[:, None] * self.per_entry(matrix), width)

    def normalized(self) -> "SparseRows":
        lengths = np.sqrt(self.per_row(self.values**2))
        return SparseRows(
            self.sizes, self.columns, self.values / self.per_entry(lengths)
        )
