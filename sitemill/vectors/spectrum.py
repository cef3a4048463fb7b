"""Incremental PCA over batches of vectors (deliveries), without rereading earlier batches.

Prepend a column of ones to the vectors and take the R factor of the QR decomposition. Its first row
encodes the count and mean, and the rest is the R factor of the centred vectors. Stacking two factors and
decomposing again gives the factor of the combined data, so tasks and batches share the same exact merge.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sitemill.operators.matrices import reduce_to_matrix
from sitemill.plans.tasks import as_matrix
from sitemill.plans.workspace import resolve_output_folder
from sitemill.sources.files import Location
from sitemill.sources.model_files import (
    get_latest_version_path,
    create_next_version,
    read_model,
    write_model,
)
from sitemill.sources.tables import read_table
from sitemill.vectors.components import Components, normalize_signs
from sitemill.vectors.usable import Vectors

_SPECTRUM_SCHEMA = (
    "component_no int, variance double, explained_share double, cumulative_share double"
)
# Rounding errors make identical vectors appear to vary, but by less than this fraction of their norm.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Scatter:
    """Sufficient statistics for PCA: an R `factor` whose size depends only on the vector dimension."""

    factor: np.ndarray

    @classmethod
    def of(cls, vectors: DataFrame) -> "Scatter":
        """Summarize the `vector` column in a single pass. Requires at least one row."""
        return cls(reduce_to_matrix(vectors, _compute_r_factor, _merge_r_factors))

    @property
    def count(self) -> int:
        return round(self.factor[0, 0] ** 2)

    @property
    def mean(self) -> np.ndarray:
        return self.factor[0, 1:] / self.factor[0, 0]

    def merge(self, other: "Scatter") -> "Scatter":
        if len(self.mean) != len(other.mean):
            raise ValueError(
                f"vectors of {len(self.mean)} and of {len(other.mean)} numbers don't mix"
            )
        return Scatter(_merge_r_factors(self.factor, other.factor))

    def spectrum(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sample variances and their principal directions (as rows), both empty if there is no variance."""
        dim = len(self.mean)
        _, singular_values, directions = np.linalg.svd(
            np.vstack([self.factor[1:, 1:], np.zeros(dim)])
        )
        if singular_values[0] <= _ROUNDING_TOLERANCE * np.linalg.norm(
            self.factor[:, 1:]
        ):
            return np.zeros(0), np.zeros((0, dim))
        return np.pad(singular_values, (0, dim - len(singular_values))) ** 2 / (
            self.count - 1
        ), normalize_signs(directions)

    def save(self, spark: SparkSession, folder: str) -> None:
        with create_next_version(spark, folder) as version_path:
            write_model(spark, f"{version_path}/scatter.json", vars(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Scatter":
        return cls(
            **read_model(
                spark, f"{get_latest_version_path(spark, folder)}/scatter.json"
            )
        )


def upsert_batch_summary(
    vectors: Vectors, folder: str, delivery: str
) -> Scatter | None:
    """Upsert the summary of the batch named `delivery` and return the merged summary of `folder`, if any.

    A non-empty batch replaces an earlier one with the same name. A batch whose vector dimension differs
    from the others is rejected before anything is written.
    """
    if not delivery[:1].isalnum() or set(delivery) & set("/:"):
        raise ValueError(
            "a delivery's name must begin with a letter or digit, and hold no / or :"
        )
    spark = vectors.rows.sparkSession
    new_summary = Scatter.of(vectors.rows) if vectors.count else None
    other_paths = (
        f"{folder}/{name}"
        for name in Location(spark, folder).names()
        if name != delivery or not new_summary
    )
    # An interrupted first run leaves a folder with no versions.
    stored_summaries = (
        Scatter.load(spark, path)
        for path in other_paths
        if Location(spark, path).names()
    )
    merged = reduce(
        Scatter.merge, stored_summaries, new_summary or next(stored_summaries, None)
    )
    if new_summary:
        new_summary.save(spark, f"{folder}/{delivery}")
    return merged


def _compute_r_factor(batch: pa.RecordBatch) -> np.ndarray:
    return np.linalg.qr(
        np.column_stack([np.ones(len(batch)), as_matrix(batch["vector"])]), "r"
    )


def _merge_r_factors(upper: np.ndarray, lower: np.ndarray) -> np.ndarray:
    return np.linalg.qr(np.vstack([upper, lower]), "r")


def embedding_variance_spectrum(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    delivery: str = "all",
    k: int = 10,
) -> DataFrame:
    """Add a batch of embeddings to the incremental PCA and return the explained variance per component.

    Writes the batch summaries to `deliveries` and the top `k` components across all batches to `model`.
    """
    output = resolve_output_folder(spark, output)
    vectors = Vectors.usable(read_table(spark, data_dir, "embeddings"))
    scatter = upsert_batch_summary(vectors, f"{output}/deliveries", delivery)
    if scatter is None:
        return spark.createDataFrame([], _SPECTRUM_SCHEMA)
    variances, directions = scatter.spectrum()
    variance_ratios = variances / variances.sum()
    Components(scatter.mean, directions[:k], variance_ratios[:k]).save(
        spark, f"{output}/model"
    )
    metrics = np.column_stack(
        [variances, variance_ratios, variance_ratios.cumsum()]
    ).tolist()
    return spark.createDataFrame(
        [(component_no, *row) for component_no, row in enumerate(metrics, 1)],
        _SPECTRUM_SCHEMA,
    )
