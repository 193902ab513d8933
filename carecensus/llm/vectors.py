"""Batch vector operations for embedding deduplication."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from carecensus.llm.arrays import to_list_array

_MIN_BITS = 8
_BUCKET_ROWS = 64

# Minimum number of similar vectors in a sample to form a dense cluster.
_DENSE_CLUSTER_MIN_SAMPLES = 8

# Floating-point tolerance for angle comparisons.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SignHashing:
    """Random-hyperplane LSH with ``tables`` independent tables of ``bits`` hyperplanes each."""

    bits: int
    tables: int
    seed: int = 0

    @classmethod
    def sized_for(
        cls, num_rows: int, threshold: float, miss_rate: float
    ) -> "SignHashing":
        """Choose enough bits to keep buckets small and enough tables to meet ``miss_rate``."""
        bits = max(_MIN_BITS, (num_rows // _BUCKET_ROWS).bit_length())
        table_miss_rate = 1 - (1 - math.acos(threshold) / math.pi) ** bits
        return cls(
            bits,
            math.ceil(math.log(miss_rate, table_miss_rate)) if table_miss_rate else 1,
        )

    def codes(self, vectors: pa.Array) -> pa.Array:
        """Compute each vector's hash code for every table."""
        dims = vectors.value_lengths().to_numpy()
        codes = np.empty((len(vectors), self.tables), np.int64)
        for dim in np.unique(dims):
            planes = np.random.default_rng(self.seed).normal(
                size=(dim, self.tables * self.bits)
            )
            sign_bits = as_matrix(vectors.filter(dims == dim)) @ planes > 0
            bit_weights = 1 << np.arange(self.bits)
            codes[dims == dim] = (
                sign_bits.reshape(-1, self.tables, self.bits) @ bit_weights
            )
        return to_list_array(codes.ravel(), np.arange(len(vectors) + 1) * self.tables)


@dataclass(frozen=True)
class Crowds:
    """Dense clusters of vectors of the same kind, stored as ``(kind, centroid)`` pairs.

    A cluster contains the vectors within half the threshold angle of its centroid. By the triangle
    inequality, every pair in a cluster meets the similarity threshold. Centroids are far enough
    apart that no pair from different clusters does.
    """

    centres: tuple[tuple[int, np.ndarray], ...]
    radius: float

    @classmethod
    def in_sample(
        cls, kinds: pa.Array, vectors: pa.Array, threshold: float
    ) -> "Crowds":
        kinds = kinds.to_numpy()
        max_angle = math.acos(threshold)
        centroids = []
        for kind in np.unique(kinds):
            matrix = as_matrix(vectors.filter(kinds == kind))
            matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
            adjacency = cosine_similarities(matrix, matrix) >= threshold
            kind_centroids = matrix[:0]
            while (
                members := adjacency[adjacency.sum(axis=1).argmax()]
            ).sum() >= _DENSE_CLUSTER_MIN_SAMPLES:
                centroid = matrix[members].mean(axis=0, keepdims=True)
                if (
                    _angles(kind_centroids, centroid) > 2 * max_angle + _TOLERANCE
                ).all():
                    kind_centroids = np.vstack([kind_centroids, centroid])
                    centroids.append((kind, centroid))
                adjacency = adjacency & ~members
        return cls(tuple(centroids), max_angle / 2 - _TOLERANCE)

    def assign(self, kinds: pa.Array, vectors: pa.Array) -> pa.Array:
        """Return each vector's cluster label, or null if it is outside every cluster."""
        kinds = kinds.to_numpy()
        labels = np.full(len(vectors), -1)
        for label, (kind, centroid) in enumerate(self.centres):
            if len(rows := np.flatnonzero(kinds == kind)):
                labels[
                    rows[
                        _angles(as_matrix(vectors.take(rows)), centroid) <= self.radius
                    ]
                ] = label
        return pa.array(labels, mask=labels < 0)


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as float64, rescaled exactly to avoid overflow when squared."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def cosine_similarities(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a @ b.T / np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1))


def _angles(matrix: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    return np.arccos(cosine_similarities(matrix, centroid)[:, 0].clip(-1, 1))
