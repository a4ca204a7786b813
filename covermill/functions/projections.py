"""Multi-probe random-projection LSH for the approximate nearest-neighbour join.

A point's hash code has one bit per hyperplane, indicating which side it lies on. A query also
probes the buckets across nearby hyperplanes, as in Lv et al., "Multi-Probe LSH" (2007).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NUM_CANDIDATE_PLANES = 256
# Probing a bucket costs about as much as computing distances to this many rows.
_ROWS_PER_PROBE = 100


@dataclass(frozen=True)
class ProjectionHash:
    """Hyperplane hash with each projection scaled by the typical difference between true neighbours.

    A query probes a bucket if its summed distance to the hyperplanes crossed is at most `reach`.
    """

    normals: np.ndarray
    offsets: np.ndarray
    reach: float

    @classmethod
    def tune(
        cls,
        queries: np.ndarray,
        neighbours: np.ndarray,
        sample: np.ndarray,
        num_candidates: int,
        recall: float,
        seed: int,
    ) -> ProjectionHash:
        """Fit the lowest-cost hash that achieves `recall` on the queries' true `neighbours`.

        `sample` represents all `num_candidates` rows. From a pool of random hyperplanes, greedily
        add the one that separates the most non-neighbours per separated neighbour, for as long as
        that reduces the cost. Small or unstructured datasets therefore get no hyperplanes, and the
        search is exact.
        """
        rng = np.random.default_rng(seed)
        best_hash = cls(queries[:0].T, np.zeros(0), 0.0)
        if not np.ptp(sample, axis=0).any():
            return best_hash
        planes = _random_planes(rng, sample, neighbours - queries[:, None])
        projections = planes.heights(queries)
        sample_bits = planes.heights(sample) > 0
        separated = (planes.heights(neighbours) > 0) != (projections[:, None] > 0)
        loss = separated.mean(axis=(0, 1)) + 0.002
        query_bits = projections > 0
        collisions = np.ones((len(queries), len(sample)), np.float32)
        selected = []
        min_cost = num_candidates
        while len(selected) < 62 and collisions.sum() > len(queries) / 8:
            num_above = collisions @ sample_bits.astype(np.float32)
            num_remaining = np.where(
                query_bits, num_above, collisions.sum(axis=1)[:, None] - num_above
            ).sum(axis=0)
            selected.append(
                (np.log((collisions.sum() + 1) / (num_remaining + 1)) / loss).argmax()
            )
            collisions *= (
                query_bits[:, selected[-1], None] == sample_bits[:, selected[-1]]
            )
            probe_distances = (
                separated[..., selected] * np.abs(projections[:, None, selected])
            ).sum(axis=2)
            probe_radius = np.quantile(probe_distances, recall, method="higher") + 1e-9
            trial_hash = cls(
                planes.normals[:, selected], planes.offsets[selected], probe_radius
            )
            cost = trial_hash._work(queries, sample, num_candidates)
            if cost > 1.5 * min_cost:
                break
            if cost < min_cost:
                best_hash, min_cost = trial_hash, cost
        return best_hash

    def heights(self, points: np.ndarray) -> np.ndarray:
        """Return the scaled signed distance from each point to each hyperplane."""
        return points @ self.normals - self.offsets

    def codes(self, points: np.ndarray) -> np.ndarray:
        """Return each point's bucket code. The lowest bits correspond to the best hyperplanes."""
        return (self.heights(points) > 0) @ (1 << np.arange(len(self.offsets)))

    def probes(
        self, points: np.ndarray, num_bits: int = 64
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of point indices and bucket codes to probe.

        Codes are truncated to their lowest `num_bits` bits. The points' own buckets come first.
        """
        rows = np.arange(len(points))
        probe_distances = np.zeros(len(points))
        plane_distances = np.abs(self.heights(points).T[:num_bits])
        codes = self.codes(points) % (1 << len(plane_distances))
        for bit, distance in enumerate(plane_distances):
            flip_idx = np.flatnonzero(probe_distances + distance[rows] <= self.reach)
            probe_distances = np.append(
                probe_distances, probe_distances[flip_idx] + distance[rows[flip_idx]]
            )
            codes = np.append(codes, codes[flip_idx] ^ (1 << bit))
            rows = np.append(rows, rows[flip_idx])
        return rows, codes

    def closest(self, points: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
        """Return each point's `k` nearest candidate indices in its probed buckets, padded with -1."""
        top_k = _init_top_k(len(points), k)
        codes, (query_rows, probe_codes) = self.codes(candidates), self.probes(points)
        candidate_order = codes.argsort(kind="stable")
        probe_order = probe_codes.argsort(kind="stable")
        buckets, starts = np.unique(codes[candidate_order], return_index=True)
        spans = (
            probe_codes[probe_order].searchsorted(buckets, side)
            for side in ("left", "right")
        )
        for candidate_rows, begin, end in zip(
            np.split(candidate_order, starts[1:]), *spans, strict=False
        ):
            _update_top_k(
                top_k,
                points,
                query_rows[probe_order[begin:end]],
                candidates,
                candidate_rows,
            )
        return top_k.astype(np.int32)

    def _work(
        self, queries: np.ndarray, sample: np.ndarray, num_candidates: int
    ) -> float:
        """Estimate the cost per query in distance computations, including probe overhead."""
        codes, (_, probe_codes) = np.sort(self.codes(sample)), self.probes(queries)
        num_collisions = (
            codes.searchsorted(probe_codes, "right") - codes.searchsorted(probe_codes)
        ).sum()
        return (
            num_collisions * num_candidates / len(sample)
            + _ROWS_PER_PROBE * len(probe_codes)
        ) / len(queries)


def brute_force_knn(points: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    """Run an exact k-NN search, like `ProjectionHash.closest` with all candidates in one bucket."""
    top_k = _init_top_k(len(points), k)
    _update_top_k(
        top_k, points, np.arange(len(points)), candidates, np.arange(len(candidates))
    )
    return top_k.astype(np.int32)


def _random_planes(
    rng: np.random.Generator, sample: np.ndarray, deltas: np.ndarray
) -> ProjectionHash:
    """Sample hyperplanes through the midpoints of random point pairs.

    Normals are Gaussian, biased towards directions in which the neighbour `deltas` are small.
    """
    deltas = deltas.reshape(-1, sample.shape[1])
    centred = sample - sample.mean(axis=0)
    sample_cov = centred.T @ centred / len(sample)
    neighbour_cov = deltas.T @ deltas / len(deltas)
    neighbour_cov += 1e-4 * np.trace(sample_cov) * np.eye(len(neighbour_cov))
    normals = rng.normal(size=(len(neighbour_cov), _NUM_CANDIDATE_PLANES))
    normals = np.linalg.solve(
        neighbour_cov,
        sample_cov @ np.linalg.solve(np.linalg.cholesky(neighbour_cov).T, normals),
    )
    normals /= np.sqrt(np.einsum("ij,ij->j", normals, neighbour_cov @ normals))
    midpoints = sample[rng.integers(len(sample), size=(2, _NUM_CANDIDATE_PLANES))].mean(
        axis=0
    )
    return ProjectionHash(normals, np.einsum("ji,ij->j", midpoints, normals), 0.0)


def _init_top_k(num_points: int, k: int) -> np.ndarray:
    return np.full((num_points, k), np.iinfo(np.int64).max)


def _update_top_k(
    top_k: np.ndarray,
    points: np.ndarray,
    query_rows: np.ndarray,
    candidates: np.ndarray,
    candidate_rows: np.ndarray,
) -> None:
    """Merge `candidate_rows` into the top-k lists of `query_rows`, in place.

    Each entry is an int64 with a float32 squared distance in the high bits and the row index in the
    low bits. A single `partition` therefore selects the nearest and breaks ties by lowest row index.
    """
    if not len(candidate_rows) or not len(query_rows):
        return
    shifted = candidates[candidate_rows] - candidates[candidate_rows[0]]
    k = top_k.shape[1]
    sq_norms = np.einsum("ij,ij->i", shifted, shifted)
    block_size = 1 + (1 << 17) // len(candidate_rows)
    weights = np.column_stack([-2 * shifted, sq_norms, np.ones(len(candidate_rows))]).T
    for start in range(0, len(query_rows), block_size):
        block = query_rows[start : start + block_size]
        queries = points[block] - candidates[candidate_rows[0]]
        queries = np.column_stack(
            [queries, np.ones(len(block)), np.einsum("ij,ij->i", queries, queries)]
        )
        entries = np.empty((len(block), k + len(candidate_rows)), np.int64)
        entries[:, :k] = top_k[block]
        float_view = entries[:, k:].view(np.float32)
        float_view[:, 1::2], float_view.view(np.int32)[:, ::2] = (
            queries @ weights,
            candidate_rows,
        )
        entries.partition(k - 1, axis=1)
        top_k[block] = entries[:, :k]
