"""Spherical k-means on sparse vectors (Dhillon and Modha, Machine Learning 2001).

Short documents share few words even within a topic, so initializing centroids from single documents often
splits one topic and merges two others. Instead, centroids are initialized by clustering a truncated SVD of a
bounded sample, where documents on the same topic are close together, then refined on the full dataset.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sitemill.learning.sparse import SparseRows
from sitemill.operators.matrices import reduce_to_matrix
from sitemill.operators.ranking import hash_sample

_POWER_ITERATIONS = 8
_RESTARTS, _STEPS_PER_RESTART = 20, 10
_CONVERGENCE_TOLERANCE = 1e-3


def fit_centroids(
    vectors: DataFrame, num_features: int, k: int, seed: int, sample_size: int = 2_000
) -> np.ndarray:
    """Fit `k` centroids to `build_word_vectors` output. Each returned column sums one cluster's unit vectors.

    Iteration stops when the total cosine similarity of vectors to their centroids improves by at most 0.1%.
    """
    sample = SparseRows.of(
        hash_sample(vectors, "article_id", sample_size, vectors.count(), seed).toArrow()
    )
    sample = sample.normalized()
    rng = np.random.default_rng(seed)
    subspace = rng.normal(size=(len(sample.sizes), 2 * k))
    for _ in range(_POWER_ITERATIONS):
        subspace = sample.times(
            sample.transposed_times(np.linalg.qr(subspace)[0], num_features)
        )
    points = _normalize_columns(
        np.linalg.svd(subspace, full_matrices=False)[0][:, :k].T
    ).T
    candidates = (_cluster_points(points, k, rng) for _ in range(_RESTARTS))
    centres = sample.transposed_times(
        max(candidates, key=lambda assignments: _cohesion(points.T @ assignments)),
        num_features,
    )
    cohesion = 0
    while True:
        centres = reduce_to_matrix(vectors, partial(_sum_cluster_vectors, centres))
        previous_cohesion = cohesion
        if (cohesion := _cohesion(centres)) <= (
            1 + _CONVERGENCE_TOLERANCE
        ) * previous_cohesion:
            return centres


def find_nearest_centroids(centres: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    unit_centres = _normalize_columns(centres)
    return np.concatenate(
        [
            rows.times(unit_centres).argmax(axis=1)
            for rows in SparseRows.in_chunks(batch)
        ]
    )


def _sum_cluster_vectors(centres: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    rows = SparseRows.of(batch).normalized()
    flat_indices = np.ravel_multi_index(
        (rows.columns, rows.per_entry(find_nearest_centroids(centres, batch))),
        centres.shape,
    )
    return np.bincount(flat_indices, rows.values, centres.size).reshape(centres.shape)


def _cluster_points(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Run spherical k-means with k-means++ initialization and return one-hot assignments (points by clusters)."""
    centres = np.zeros((points.shape[1], k))
    distances = np.full(len(points), 2.0)
    for centre in centres.T:
        centre[:] = points[np.argmax(distances / rng.exponential(size=len(points)))]
        distances = np.minimum(distances, 1 - points @ centre)
    for _ in range(_STEPS_PER_RESTART):
        assignments = np.eye(k)[(points @ centres).argmax(axis=1)]
        centres = _normalize_columns(points.T @ assignments)
    return assignments


def _cohesion(cluster_sums: np.ndarray) -> float:
    return np.linalg.norm(cluster_sums, axis=0).sum()


def _normalize_columns(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=0), np.finfo(float).tiny)
