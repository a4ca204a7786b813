"""Spatial partitioning for the nearest-neighbour join: splits points into prunable regions.

The partition tree has two uses. Fitted to a sample, it determines which points Spark shuffles
together; within a task, it avoids most of the distance computations.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

# Distances are rounded to this many decimals before ranking, so that noise doesn't break ties.
DECIMALS = 6
_ROUNDING_TOLERANCE = 10.0**-DECIMALS

_REGION_SIZE = 1024
# Number of points compared with a region at a time, sized to fit in the CPU cache.
_BLOCK_SIZE = 256
_GROUPS = 64
_SPLIT_SAMPLE_SIZE = 1000
_MIN_SPLIT_FRACTION = 0.05


@dataclass(frozen=True)
class OrientedBoundingBox:
    """A box aligned with a region's principal axes, which tightly bounds points of one category."""

    axes: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @staticmethod
    def around(points: np.ndarray) -> OrientedBoundingBox:
        """Build the bounding box of the points."""
        axes = _spread(points)[1]
        rotated = points @ axes
        return OrientedBoundingBox(axes, rotated.min(axis=0), rotated.max(axis=0))

    def distance(self, points: np.ndarray) -> np.ndarray:
        """Return each point's distance to the box, a lower bound for anything inside it."""
        rotated = points @ self.axes
        deltas = rotated - np.clip(rotated, self.low, self.high)
        return np.sqrt(np.einsum("ij,ij->i", deltas, deltas))


@dataclass(frozen=True)
class SplitNode:
    """A splitting hyperplane with a unit normal. Each child is another split or a region ID."""

    normal: np.ndarray
    offset: float
    below: SplitNode | int
    above: SplitNode | int


@dataclass(frozen=True)
class _DistancePrefilter:
    """Squared-distance weights for a region's points, centred on `origin` and scaled by `unit`."""

    origin: np.ndarray
    unit: float
    weights: np.ndarray

    @staticmethod
    def of(points: np.ndarray) -> _DistancePrefilter:
        origin = points.mean(axis=0)
        scale = max(np.linalg.norm(points - origin, axis=1).max(), _ROUNDING_TOLERANCE)
        scaled = (points - origin) / scale
        weights = np.column_stack([-2 * scaled, np.einsum("ij,ij->i", scaled, scaled)])
        return _DistancePrefilter(origin, scale, weights.astype(np.float32))


def build_partition_tree(
    points: np.ndarray, size: int
) -> tuple[SplitNode | int, list[np.ndarray]]:
    """Split points into regions of at most `size`. Return the tree and each region's row indices."""
    regions: list[np.ndarray] = []

    def build_subtree(rows: np.ndarray) -> SplitNode | int:
        if len(rows) > size and points.shape[1]:
            normal, offset = _choose_split_plane(
                points[rows[:: 1 + len(rows) // _SPLIT_SAMPLE_SIZE]]
            )
            above = points[rows] @ normal > offset
            if 0 < above.sum() < len(rows):
                return SplitNode(
                    normal,
                    offset,
                    build_subtree(rows[~above]),
                    build_subtree(rows[above]),
                )
        regions.append(rows)
        return len(regions) - 1

    return build_subtree(np.arange(len(points))), regions


def replace_regions(
    tree: SplitNode | int, replacements: Mapping[int, SplitNode | int]
) -> SplitNode | int:
    """Return a copy of the tree with the given regions replaced by new IDs or subtrees."""
    if isinstance(tree, int):
        return replacements.get(tree, tree)
    children = (
        replace_regions(child, replacements) for child in (tree.below, tree.above)
    )
    return SplitNode(tree.normal, tree.offset, *children)


def find_regions_within_radius(
    tree: SplitNode | int, points: np.ndarray, reach: np.ndarray | None = None
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each region with the indices of the points in it or within `reach` of all its planes.

    `reach` is the search radius per point. The caller may reduce it in place between yields to
    prune the rest of the traversal.
    """
    reach = np.zeros(len(points)) if reach is None else reach
    stack = [(tree, np.arange(len(points)))]
    while stack:
        node, rows = stack.pop()
        if not len(rows):
            continue
        if isinstance(node, int):
            yield node, rows
            continue
        signed_dist = points[rows] @ node.normal - node.offset
        stack.append((node.above, rows[signed_dist > -reach[rows]]))
        stack.append((node.below, rows[signed_dist <= reach[rows]]))


def assign_regions(tree: SplitNode | int, points: np.ndarray) -> np.ndarray:
    """Return the ID of the region that contains each point."""
    regions = np.empty(len(points), dtype=np.int32)
    for region, rows in find_regions_within_radius(tree, points):
        regions[rows] = region
    return regions


def closest(
    points: np.ndarray,
    candidates: np.ndarray,
    k: int,
    max_distance: np.ndarray | float,
    epsilon: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each point's `k` nearest candidates within its `max_distance`.

    Returns their distances (padded with infinity if there are fewer than `k`), their row indices,
    and the radius within which any other candidate must lie to enter the top k.

    Each top-k entry is encoded as the complex number `distance + row * 1j`. NumPy sorts by real
    part and then by imaginary part, so a single sort also breaks ties by row index.
    """
    top_k = np.full((len(points), k), complex(np.inf, 0))
    radius = np.full(len(points), max_distance)
    pruning_radius = radius / (1 + epsilon)

    def search_region(region: int, rows: np.ndarray) -> None:
        rows = rows[boxes[region].distance(points[rows]) <= pruning_radius[rows]]
        for start in range(0, len(rows), _BLOCK_SIZE):
            block = rows[start : start + _BLOCK_SIZE]
            matched_idx, entries = _find_neighbours_within_radius(
                points[block],
                candidates,
                regions[region],
                prefilters[region],
                radius[block],
                k,
            )
            block = block[matched_idx]
            top_k[block] = np.sort(
                np.hstack([top_k[block], entries]), axis=1, kind="stable"
            )[:, :k]
            radius[block] = np.minimum(
                radius[block], top_k[block, -1].real + _ROUNDING_TOLERANCE
            )
            pruning_radius[block] = radius[block] / (1 + epsilon)

    if len(candidates):
        tree, regions = build_partition_tree(candidates, max(_REGION_SIZE, k))
        boxes = [OrientedBoundingBox.around(candidates[rows]) for rows in regions]
        prefilters = [_DistancePrefilter.of(candidates[rows]) for rows in regions]
        point_regions = assign_regions(tree, points)
        for region in np.unique(point_regions):
            search_region(region, np.flatnonzero(point_regions == region))
        for region, rows in find_regions_within_radius(tree, points, pruning_radius):
            search_region(region, rows[point_regions[rows] != region])
    return top_k.real, top_k.imag.astype(int), radius


def _find_neighbours_within_radius(
    points: np.ndarray,
    candidates: np.ndarray,
    rows: np.ndarray,
    prefilter: _DistancePrefilter,
    radius: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Search `candidates[rows]` within `radius`. Return matched point indices and padded entries.

    A float32 matrix product prefilters the pairs, with a margin for its worst-case rounding error.
    Distances for the few remaining pairs are then computed directly in double precision.
    """
    scaled = (points - prefilter.origin) / prefilter.unit
    sq_norms = np.einsum("ij,ij->i", scaled, scaled)
    # With row norms of at most 1, no product can overflow and all share the same error bound.
    row_norms = np.sqrt(sq_norms + 1)
    normalized = (
        np.column_stack([scaled, np.ones(len(scaled))]) / row_norms[:, None]
    ).astype(np.float32)
    scores = prefilter.weights @ normalized.T
    margin = 3 * (scaled.shape[1] + 5) * 2.0**-24 + 1e-12 * row_norms

    def get_score_threshold(
        distance: np.ndarray, idx: np.ndarray | slice
    ) -> np.ndarray:
        bound = ((distance / prefilter.unit) ** 2 - sq_norms[idx]) / row_norms[
            idx
        ] + margin[idx]
        return bound.clip(-4, 4).astype(np.float32)

    # The k-th smallest group minimum is a tight upper bound on the k-th smallest score overall.
    num_groups = min(max(_GROUPS, 3 * k), len(rows))
    tail_start = len(rows) - len(rows) % num_groups
    group_mins = scores[:tail_start].reshape(-1, num_groups, len(points)).min(axis=0)
    np.minimum(
        group_mins[: len(rows) - tail_start],
        scores[tail_start:],
        out=group_mins[: len(rows) - tail_start],
    )
    threshold = get_score_threshold(radius, slice(None))
    counts = (group_mins <= threshold).sum(axis=0, dtype=np.int32)
    dense_idx = np.flatnonzero(counts > k)
    if len(dense_idx):
        kth = (
            np.partition(group_mins.T[dense_idx], k - 1, axis=1)[:, k - 1]
            + margin[dense_idx]
        )
        kth = (
            np.sqrt(kth * row_norms[dense_idx] + sq_norms[dense_idx]) * prefilter.unit
            + _ROUNDING_TOLERANCE
        )
        threshold[dense_idx] = np.minimum(
            threshold[dense_idx], get_score_threshold(kth, dense_idx)
        )

    candidate_idx, point_idx = np.divmod(
        np.flatnonzero(scores <= threshold), len(points)
    )
    order = point_idx.astype(np.int16).argsort(kind="stable")
    point_idx = point_idx[order]
    candidate_idx = candidate_idx[order]
    deltas = points.take(point_idx, axis=0)
    deltas -= candidates.take(rows[candidate_idx], axis=0)
    distances = np.sqrt(np.einsum("ij,ij->i", deltas, deltas)).round(DECIMALS)
    match_counts = np.bincount(point_idx)
    matched_idx = np.flatnonzero(match_counts)
    out_row = np.arange(len(matched_idx)).repeat(match_counts[matched_idx])
    out_col = (
        np.arange(len(point_idx)) - (match_counts.cumsum() - match_counts)[point_idx]
    )
    entries = np.full(
        (len(matched_idx), out_col.max(initial=0) + 1), complex(np.inf, 0)
    )
    entries[out_row, out_col] = distances + 1j * rows[candidate_idx]
    return matched_idx, entries


def _spread(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the variances along the points' principal axes in ascending order, and those axes."""
    centred = points - points.mean(axis=0)
    return np.linalg.eigh(centred.T @ centred / len(points))


def _choose_split_plane(points: np.ndarray) -> tuple[np.ndarray, float]:
    """Choose a plane between two clusters, or else a median split on the first principal axis.

    Any plane gives correct results, but one between clusters rarely falls within a search radius.
    Clusters are found with 2-means, initialized from the top principal axes. Later iterations are
    whitened, because categories separate along directions of low within-cluster variance, not
    along the direction of highest overall variance.
    """
    variances, axes = _spread(points)
    centre = points.mean(axis=0)
    centred = points - centre
    whitening = axes / (variances + 0.01 * variances[-1] + 1e-30) @ axes.T
    best_plane = (axes[:, -1], float(np.median(points @ axes[:, -1])))
    best_separation = 0.0
    for initial_axis in axes.T[-3:]:
        above = centred @ initial_axis > 0
        for iteration in range(6):
            if not _MIN_SPLIT_FRACTION <= above.mean() <= 1 - _MIN_SPLIT_FRACTION:
                break
            mean_above = centred[above].mean(axis=0)
            mean_below = centred[~above].mean(axis=0)
            normal = (
                whitening @ (mean_above - mean_below)
                if iteration >= 2
                else mean_above - mean_below
            )
            normal /= np.linalg.norm(normal)
            projections = centred @ normal
            upper = mean_above @ normal
            lower = mean_below @ normal
            between_var = above.mean() * upper**2 + (1 - above.mean()) * lower**2
            above = projections > (upper + lower) / 2
        else:
            separation = between_var / (
                projections.var() - between_var + 0.1 * variances[-1]
            )
            if separation > best_separation:
                best_plane = (normal, float(centre @ normal + (upper + lower) / 2))
                best_separation = separation
    return best_plane
