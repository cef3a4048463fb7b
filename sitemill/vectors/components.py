"""Principal component analysis using tall-skinny QR (Demmel et al., SIAM J. Sci. Comput. 2012).

Each task reduces its centred vectors to a triangular R factor. A tree reduction merges these into one
factor with the singular values and right singular vectors of the full matrix. Avoiding the covariance
matrix preserves the precision of small components. Vectors with too many dimensions for a square factor
are first projected onto a subspace found by randomized block Krylov iteration (Musco and Musco, NIPS 2015).
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, posexplode

from sitemill.operators.matrices import reduce_to_matrix
from sitemill.plans.tasks import Columns, as_matrix, map_batches, rows_as_lists
from sitemill.plans.workspace import resolve_output_folder
from sitemill.sources.model_files import (
    get_latest_version_path,
    create_next_version,
    read_model,
    write_model,
)
from sitemill.sources.store import StoredTable
from sitemill.sources.tables import read_table
from sitemill.vectors.usable import Vectors

_OVERSAMPLING_DIMS = 22
# Convergence tolerances for a component's variance error, relative to its own variance and to the largest.
_SETTLED, _NEGLIGIBLE = 1e-4, 1e-12


@dataclass(frozen=True)
class Components:
    """A PCA model: the `mean`, principal `directions` as rows, and explained variance ratios (`shares`)."""

    mean: np.ndarray
    directions: np.ndarray
    shares: np.ndarray

    @classmethod
    def fit(
        cls, vectors: Vectors, k: int = 10, longest_direct: int = 1_024, seed: int = 0
    ) -> "Components":
        """Fit `k` components to all vectors, capped at the vector dimension, or none if all are identical.

        Vectors with up to `longest_direct` dimensions take two passes. Larger ones need additional passes.
        """
        mean, has_variance = _mean(vectors) if vectors.count else (np.zeros(0), False)
        if not has_variance:
            return cls(mean, np.zeros((0, len(mean))), np.zeros(0))
        basis = (
            np.eye(len(mean))
            if len(mean) <= longest_direct
            else _leading_subspace(vectors, mean, k, seed)
        )

        def compute_r_factor(batch: pa.RecordBatch) -> np.ndarray:
            # The last column tracks the total variance, since the basis may capture only part of it.
            centred = as_matrix(batch["vector"]) - mean
            return np.linalg.qr(
                np.column_stack([centred @ basis, np.linalg.norm(centred, axis=1)]), "r"
            )

        r_factor = reduce_to_matrix(
            vectors.rows,
            compute_r_factor,
            lambda *factors: np.linalg.qr(np.vstack(factors), "r"),
        )
        _, singular_values, vt = np.linalg.svd(r_factor[:, :-1])
        directions = normalize_signs(vt[:k] @ basis.T)
        return cls(
            mean,
            directions,
            np.pad(singular_values, (0, k))[: len(directions)] ** 2
            / (r_factor[:, -1] ** 2).sum(),
        )

    def reduce(self, vectors: DataFrame) -> DataFrame:
        """Project each `vector` onto the principal directions, returning its `vec_id` and `coordinates`."""
        mean, directions = self.mean, self.directions

        def project(batch: pa.RecordBatch) -> Columns:
            coordinates = (as_matrix(batch["vector"]) - mean) @ directions.T
            return {
                "vec_id": batch["vec_id"],
                "coordinates": rows_as_lists(coordinates),
            }

        return map_batches(
            vectors, partial(map, project), "vec_id bigint, coordinates array<double>"
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        with create_next_version(spark, model_dir) as version_path:
            write_model(spark, f"{version_path}/components.json", vars(self))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Components":
        return cls(
            **read_model(
                spark, f"{get_latest_version_path(spark, model_dir)}/components.json"
            )
        )


def normalize_signs(directions: np.ndarray) -> np.ndarray:
    """Flip signs so each row's largest-magnitude element is positive, making results reproducible."""
    return directions * np.sign(
        np.take_along_axis(directions, np.abs(directions).argmax(axis=1)[:, None], 1)
    )


def _mean(vectors: Vectors) -> tuple[np.ndarray, bool]:
    """Return the mean vector and whether any two vectors differ."""

    def summarize(batch: pa.RecordBatch) -> np.ndarray:
        matrix = as_matrix(batch["vector"]).astype(np.float64)
        return np.stack([matrix.sum(axis=0), matrix.min(axis=0), matrix.max(axis=0)])

    def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.stack([a[0] + b[0], np.minimum(a[1], b[1]), np.maximum(a[2], b[2])])

    sums, mins, maxes = reduce_to_matrix(vectors.rows, summarize, merge)
    return np.clip(sums / vectors.count, mins, maxes), (mins < maxes).any()


def _leading_subspace(
    vectors: Vectors, mean: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Return orthonormal columns that span the top `k` principal directions.

    Each pass multiplies the latest block by the scatter matrix and extends the basis with the result.
    The residual of each estimated direction bounds its variance error and serves as the convergence test.
    """

    def apply_scatter_matrix(block: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
        centred = as_matrix(batch["vector"]) - mean
        return centred.T @ (centred @ block)

    basis = scatter_products = np.zeros((len(mean), 0))
    krylov_block = np.random.default_rng(seed).normal(
        size=(len(mean), k + _OVERSAMPLING_DIMS)
    )
    while True:
        basis_block = np.linalg.qr(np.hstack([basis, krylov_block]))[0][
            :, basis.shape[1] :
        ]
        krylov_block = reduce_to_matrix(
            vectors.rows, partial(apply_scatter_matrix, basis_block)
        )
        basis, scatter_products = np.hstack([basis, basis_block]), np.hstack(
            [scatter_products, krylov_block]
        )
        eigvals, eigvecs = (
            array[..., -k:] for array in np.linalg.eigh(basis.T @ scatter_products)
        )
        residuals = np.linalg.norm(
            scatter_products @ eigvecs - basis @ eigvecs * eigvals, axis=0
        )
        converged = residuals <= _SETTLED * eigvals + _NEGLIGIBLE * eigvals[-1]
        if converged.all() or basis.shape[1] == len(mean):
            return basis @ eigvecs


def embedding_principal_components(
    spark: SparkSession, data_dir: str, output: str | None = None, *, k: int = 10
) -> DataFrame:
    """Fit and save a PCA model of the embeddings, then project every vector onto its components.

    Writes `model` and `coordinates` under the output folder. Returns one row per vector and component.
    """
    output = resolve_output_folder(spark, output)
    vectors = Vectors.usable(read_table(spark, data_dir, "embeddings"))
    Components.fit(vectors, k).save(spark, f"{output}/model")
    model = Components.load(spark, f"{output}/model")
    projected = (
        StoredTable(spark, f"{output}/coordinates")
        .overwrite(model.reduce(vectors.rows))
        .read()
    )
    return projected.select("vec_id", posexplode("coordinates")).select(
        "vec_id",
        (col("pos") + 1).alias("component_no"),
        col("col").alias("coordinate"),
        get(lit(model.shares.tolist()).cast("array<double>"), "pos").alias(
            "explained_share"
        ),
    )
