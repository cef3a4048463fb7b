"""Product quantization of residuals (Jégou, Douze and Schmid, IEEE TPAMI 2011)."""

from dataclasses import dataclass

import numpy as np

_SUBVECTOR_DIMS = 3
_CODEWORDS = 256
_ROWS_PER_CODEBOOK = 64 * _CODEWORDS
_ITERATIONS = 8
_MAX_SCORES_PER_BATCH = 2**21


@dataclass(frozen=True)
class Quantizer:
    """Assigns a vector to its nearest centroid's cell and encodes each subvector of the residual in one byte."""

    centres: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_cells: int, seed: int) -> "Quantizer":
        """Fit up to `num_cells` centroids and the codebooks with k-means on the distinct rows of `sample`."""
        sample = np.random.default_rng(seed).permutation(
            np.unique(sample.astype(np.float32), axis=0)
        )
        centroids = _k_means(sample, num_cells)
        sample = sample[:_ROWS_PER_CODEBOOK]
        subspaces = _split_subvectors(
            sample - centroids[find_nearest_centroids(sample, centroids)[:, 0]]
        )
        return cls(
            centroids,
            np.array([_k_means(subvectors, _CODEWORDS) for subvectors in subspaces]),
        )

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's cell and the byte codes of its residual."""
        cells = find_nearest_centroids(vectors, self.centres)[:, 0]
        subspaces = zip(
            _split_subvectors(vectors - self.centres[cells]), self.codebooks
        )
        return cells, np.hstack(
            [
                find_nearest_centroids(subvectors, codebook)
                for subvectors, codebook in subspaces
            ]
        ).astype(np.uint8)

    def decode(self, cell: int, codes: np.ndarray) -> np.ndarray:
        """Reconstruct approximate vectors from their `cell` and `codes`."""
        codewords = self.codebooks[np.arange(len(self.codebooks)), codes]
        return (
            self.centres[cell]
            + codewords.reshape(len(codes), -1)[:, : self.centres.shape[1]]
        )


def proximity_scores(points: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Score each point against every candidate. For a given point, closer candidates score higher."""
    scores = points @ candidates.T
    scores -= (candidates**2).sum(axis=1) / 2
    return scores


def find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, count: int = 1
) -> np.ndarray:
    """Return the indices of the `count` nearest centroids for each point, nearest first."""
    nearest = []
    for chunk in in_chunks(points, len(centroids)):
        scores = proximity_scores(chunk, centroids)
        nearest.append(
            scores.argmax(axis=1)[:, None]
            if count == 1
            else np.argsort(-scores, axis=1)[:, :count].copy()
        )
    return np.concatenate(nearest)


def in_chunks(rows: np.ndarray, values_per_row: int) -> list[np.ndarray]:
    """Split `rows` into chunks to bound the size of a per-chunk matrix with `values_per_row` columns."""
    chunk_size = _MAX_SCORES_PER_BATCH // values_per_row + 1
    return np.split(rows, range(chunk_size, len(rows), chunk_size))


def _k_means(points: np.ndarray, k: int) -> np.ndarray:
    """Run Lloyd's algorithm seeded with the first `k` points. Dense regions get more seeds, balancing the cells."""
    centroids = points[:k].copy()
    for _ in range(_ITERATIONS):
        labels = find_nearest_centroids(points, centroids)[:, 0]
        sizes = np.bincount(labels, minlength=len(centroids))
        sums = np.column_stack(
            [np.bincount(labels, column, len(centroids)) for column in points.T]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _split_subvectors(vectors: np.ndarray) -> np.ndarray:
    """Split vectors into one matrix of subvectors per subspace, zero-padding the last."""
    padded = np.pad(vectors, [(0, 0), (0, -vectors.shape[1] % _SUBVECTOR_DIMS)])
    return padded.reshape(len(vectors), -1, _SUBVECTOR_DIMS).transpose(1, 0, 2)
