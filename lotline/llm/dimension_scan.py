"""Nearest-neighbour scan over unit vectors that prunes candidates using partial distances.

Uses the hypothesis test from Gao and Long, "High-Dimensional Approximate Nearest Neighbor Search:
with Reliable and Efficient Distance Comparison Operations" (2023). After a random rotation, the
distance over the first ``d`` of ``D`` dimensions, scaled by ``sqrt(D / d)``, estimates the full
distance. A candidate is pruned once this estimate significantly exceeds the distance threshold.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

# Tolerance for float32 rounding error in squared distances, so that ties are never pruned.
_EPSILON = 1e-5


@dataclass(frozen=True)
class DimensionScan:
    """Blockwise scan. ``rotation`` is orthogonal, zero-padded to whole ``block_width`` blocks."""

    rotation: np.ndarray
    block_width: int
    significance: float

    @classmethod
    def of(
        cls, dimensions: int, block_width: int = 16, significance: float = 2.1
    ) -> Self:
        """Create a scan with a seeded random rotation. A higher ``significance`` prunes later."""
        rotation = np.linalg.qr(
            np.random.default_rng(0).normal(size=(dimensions, dimensions))
        ).Q
        padded = np.pad(rotation, [(0, 0), (0, -dimensions % block_width)])
        return cls(padded.astype(np.float32), block_width, significance)

    def column_blocks(self, vectors: np.ndarray) -> np.ndarray:
        """Normalise and rotate the vectors, returning a (block, vector, dimension) array."""
        rotated = normalise_rows(vectors) @ self.rotation
        return (
            rotated.reshape(len(vectors), -1, self.block_width)
            .transpose(1, 0, 2)
            .copy()
        )

    def survivors(
        self,
        queries: np.ndarray,
        candidates: np.ndarray,
        thresholds: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, candidate) indices that pass the pruning test after every block.

        ``thresholds`` holds each query's maximum squared distance. They are first tightened using
        the full distances of the ``k`` candidates that are nearest in the first block.
        """
        query_block = queries[0]
        candidate_block = candidates[0]
        partial_dists = (
            _squared_norms(query_block)[:, None]
            + _squared_norms(candidate_block)
            - 2 * query_block @ candidate_block.T
        )
        if len(candidate_block) > k:
            top_k = np.argpartition(partial_dists, k, axis=1)[:, :k]
            full_dists = _squared_norms(candidates[:, top_k] - queries[:, :, None]).sum(
                axis=0
            )
            thresholds = np.minimum(thresholds, full_dists.max(axis=1))

        block_thresholds = np.outer(self._allowances(), thresholds) + _EPSILON
        query_idx, candidate_idx = np.nonzero(
            partial_dists <= block_thresholds[0][:, None]
        )
        partial_dists = partial_dists[query_idx, candidate_idx]
        for block in range(1, len(queries)):
            partial_dists += _squared_norms(
                queries[block].take(query_idx, 0)
                - candidates[block].take(candidate_idx, 0)
            )
            mask = partial_dists <= block_thresholds[block][query_idx]
            query_idx = query_idx[mask]
            candidate_idx = candidate_idx[mask]
            partial_dists = partial_dists[mask]
        return query_idx, candidate_idx

    def _allowances(self) -> np.ndarray:
        """Return the fraction of the threshold a partial distance may reach after each block."""
        dimensions, padded_dims = self.rotation.shape
        dims_read = np.arange(self.block_width, padded_dims + 1, self.block_width)
        return np.minimum(
            dims_read / dimensions * (1 + self.significance / np.sqrt(dims_read)) ** 2,
            1,
        )


def normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row and return the result as float32."""
    scaled = _rescale(vectors)
    return (scaled / np.sqrt(_squared_norms(scaled))[:, None]).astype(np.float32)


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise cosine similarity in float64. Results do not depend on batching."""
    left, right = _rescale(left), _rescale(right)
    norm_products = np.sqrt((left * left).sum(axis=1)) * np.sqrt(
        (right * right).sum(axis=1)
    )
    return (left * right).sum(axis=1) / norm_products


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which is lossless, to avoid overflow when squaring."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(abs(vectors).max(axis=1, keepdims=True))[1])


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)
