"""Validation, sampling and normalization of the input vectors for this package's jobs."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, exists, forall, size

from sitemill.operators.ranking import hash_sample
from sitemill.plans.tasks import as_matrix


@dataclass(frozen=True)
class Vectors:
    """A dataset of `count` `rows`, each with a unique `vec_id` and a `vector` of dimension `length`."""

    rows: DataFrame
    length: int
    count: int

    @classmethod
    def usable(cls, embeddings: DataFrame) -> "Vectors":
        """Select the valid `embedding` values with the most common dimension, preferring the larger on a tie.

        A vector is valid if all its elements are finite and at least one is non-zero.
        """
        is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
        valid_df = embeddings.filter(
            is_finite & exists("embedding", lambda value: value != 0)
        )
        dim_counts = valid_df.groupBy(size("embedding").alias("length")).count()
        dim, count = dim_counts.orderBy(desc("count"), desc("length")).first() or (0, 0)
        return cls(
            valid_df.filter(size("embedding") == dim).selectExpr(
                "vec_id", "embedding AS vector"
            ),
            dim,
            count,
        )

    def sample(self, max_rows: int, seed: int) -> pa.Table:
        return hash_sample(self.rows, "vec_id", max_rows, self.count, seed).toArrow()


def unit_vectors(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Return the `vector` column as a float64 matrix with L2-normalized rows."""
    matrix = as_matrix(rows["vector"]).astype(np.float64)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
