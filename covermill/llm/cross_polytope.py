"""Cross-polytope locality-sensitive hashing (LSH) for angular distance.

The method is from Andoni et al., "Practical and Optimal LSH for Angular Distance" (2015).
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from math import ceil, log, log2, sqrt

import numpy as np

from covermill.llm.batches import splitmix64
from covermill.llm.embeddings import unit_rows

_NUM_PROBE_VERTICES = 3
_VALUES_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Multi-probe LSH in which each table hashes a vector by its nearest signed axis per rotation.

    A rotation is three rounds of random sign flips and a fast Hadamard transform in `width`
    dimensions. `axes` holds the number of candidate axes for each rotation.
    """

    width: int
    axes: tuple[int, ...]
    tables: int
    probes: int
    seed: int

    @classmethod
    def plan(
        cls,
        dimension: int,
        num_rows: int,
        threshold: float,
        miss_rate: float,
        probes: int,
        seed: int,
    ) -> CrossPolytopeHash:
        """Tune a hash for a false negative rate of `miss_rate` at cosine similarity `threshold`.

        Each table has enough buckets that unrelated vectors among `num_rows` rarely collide. The
        table count is derived from the per-table collision rate of simulated pairs at the threshold.
        """
        width = padded_width(dimension)
        bits = ceil(log2(16 * probes**2 * max(num_rows, 1)))
        axes = []
        while bits > 0:
            axes.append(min(width, max(4, 1 << (bits - 1))))
            bits -= axes[-1].bit_length()
        trial_hash = cls(width, tuple(axes), 1, probes, seed)

        first, orthogonal = map(
            unit_rows, np.random.default_rng(seed).normal(size=(2, 4000, width))
        )
        orthogonal = unit_rows(
            orthogonal - first * (first * orthogonal).sum(axis=1, keepdims=True)
        )
        second = threshold * first + sqrt(1 - threshold**2) * orthogonal
        collisions = (
            trial_hash.buckets(first)[:, :, None]
            == trial_hash.buckets(second)[:, None, :]
        )
        collision_rate = np.clip(collisions.any(axis=(1, 2)).mean(), 0.001, 0.999)
        return replace(
            trial_hash, tables=ceil(log(miss_rate) / log(1 - collision_rate))
        )

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's primary bucket and next most likely buckets in every table."""
        shape = (3, self.width, len(self.axes), self.tables, 1)
        signs = np.random.default_rng(self.seed).choice(np.float32([-1, 1]), shape)
        chunk_size = max(16, _VALUES_PER_BATCH // signs[0].size)
        chunks = (
            unit_vectors[start : start + chunk_size]
            for start in range(0, len(unit_vectors), chunk_size)
        )
        return np.concatenate([self._probe(_rotate(chunk, signs)) for chunk in chunks])

    def _probe(self, rotated: np.ndarray) -> np.ndarray:
        """Return bucket keys for the vertex combinations with the lowest squared perturbation."""
        num_rows = rotated.shape[1]
        keys = np.tile(
            np.arange(1, self.tables + 1, dtype=np.uint64)[:, None], (num_rows, 1, 1)
        )
        costs = np.zeros(keys.shape, np.float32)
        per_table_shape = (num_rows, self.tables, -1)
        for coordinates, num_axes in zip(rotated, self.axes, strict=True):
            vertices, gaps = _nearest_vertices(coordinates[..., :num_axes])
            keys = (splitmix64(keys)[..., None] + vertices[..., None, :]).reshape(
                per_table_shape
            )
            costs = (costs[..., None] + gaps[..., None, :] ** 2).reshape(
                per_table_shape
            )
            best = np.argsort(costs, axis=-1, kind="stable")[..., : self.probes]
            keys = np.take_along_axis(keys, best, -1)
            costs = np.take_along_axis(costs, best, -1)
        return keys.reshape(num_rows, -1).view(np.int64)


def padded_width(dimension: int) -> int:
    """Return the rotation width: `dimension` rounded up to a power of two, and at least 32."""
    return max(32, 1 << (dimension - 1).bit_length())


def hadamard_transform(values: np.ndarray) -> None:
    """Apply the unnormalized Walsh-Hadamard transform in place along axis 0, in O(n log n)."""
    half = len(values) // 2
    while half:
        pairs = values.reshape(len(values) // (2 * half), 2, -1)
        differences = pairs[:, 0] - pairs[:, 1]
        pairs[:, 0] += pairs[:, 1]
        pairs[:, 1] = differences
        half //= 2


def _rotate(unit_vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Zero-pad and rotate the vectors. The result is indexed by (rotation, vector, table, axis)."""
    values = np.zeros((*signs.shape[1:-1], len(unit_vectors)), np.float32)
    values[: unit_vectors.shape[1]] = unit_vectors.T[:, None, None, :]
    for sign_flips in signs:
        values *= sign_flips
        hadamard_transform(values)
    return np.ascontiguousarray(values.transpose(1, 3, 2, 0))


def _nearest_vertices(coordinates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nearest vertices (signed axes) and each one's magnitude gap to the nearest."""
    magnitudes, top_axes = np.abs(coordinates), []
    for _ in range(_NUM_PROBE_VERTICES):
        top_axes.append(magnitudes.argmax(axis=-1, keepdims=True))
        np.put_along_axis(magnitudes, top_axes[-1], -1, -1)
    axes = np.concatenate(top_axes, axis=-1)
    values = np.take_along_axis(coordinates, axes, -1)
    return (2 * axes + (values < 0)).astype(np.uint64), np.abs(
        values[..., :1]
    ) - np.abs(values)
