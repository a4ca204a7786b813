"""Tests comparing the approximate nearest-neighbour join with brute-force search."""

from __future__ import annotations

import numpy as np
import pytest

from covermill.functions.projections import ProjectionHash, brute_force_knn
from covermill.operators import hashed_neighbours as hashed
from covermill.operators.hashed_neighbours import find_approximate_neighbours
from covermill.operators.reshape import create_literal_df
from covermill.plans.matching import jobs, queries
from tests.support import (
    closest_pairs,
    data_folder,
    collect_sorted_rows,
    capture_shuffles,
)


def generate_clustered_points(seed, size):
    rng = np.random.default_rng(seed)
    centres = np.random.default_rng(0).normal(size=(60, 12))
    return 3 * centres[rng.integers(60, size=size)] + rng.normal(size=(size, 12))


def search(spark, points, candidates, k, partitions=3, **options):
    queries_df, candidates_df = (
        create_literal_df(
            spark, enumerate(vectors.tolist()), "id long, vector array<double>"
        )
        for vectors in (points, candidates)
    )
    rows = find_approximate_neighbours(
        queries_df.repartition(partitions), candidates_df, k, **options
    ).collect()
    return [
        list(zip(distances, ids, strict=True)) for _, distances, ids in sorted(rows)
    ]


def validate_and_compute_hit_rate(neighbours, points, candidates, k):
    """Validate the neighbour lists and return the fraction of entries within the exact k-th distance."""
    assert all(pairs == sorted(set(pairs)) and len(pairs) == k for pairs in neighbours)
    neighbours, ids = np.array(neighbours), np.arange(len(candidates))
    true_distances = np.linalg.norm(
        candidates[neighbours[..., 1].astype(int)] - points[:, None], axis=2
    )
    assert np.abs(neighbours[..., 0] - true_distances).max() < 1e-6
    exact = np.array(list(closest_pairs(points, candidates, ids, k)))
    return (neighbours[..., 0] <= exact[:, -1:, 0] + 1e-5).mean()


def test_probes_returns_all_buckets_within_probe_radius():
    rng = np.random.default_rng(1)
    hasher = ProjectionHash(rng.normal(size=(4, 6)), rng.normal(size=6), 1.5)
    points = rng.normal(size=(50, 4))
    bucket_bits = np.arange(64)[:, None] >> np.arange(6) & 1
    margins = hasher.heights(points)[:, None]
    within_radius = (np.abs(margins) * ((margins > 0) != bucket_bits)).sum(
        axis=2
    ) <= 1.5
    row_indices, codes = hasher.probes(points)
    assert (
        sorted(map(list, zip(row_indices, codes, strict=True)))
        == np.argwhere(within_radius).tolist()
    )
    assert (codes[:50] == hasher.codes(points)).all()


def test_tuned_hash_meets_target_recall_on_held_out_queries_at_low_cost():
    tuning_points = generate_clustered_points(1, 300)
    points = generate_clustered_points(2, 300)
    candidates = generate_clustered_points(3, 30_000)
    true_neighbours = candidates[brute_force_knn(tuning_points, candidates, 10)]
    hasher = ProjectionHash.tune(
        tuning_points, true_neighbours, candidates[:3000], len(candidates), 0.95, seed=0
    )
    approximate = hasher.closest(points, candidates, 10)
    exact = brute_force_knn(points, candidates, 10)
    assert 0.92 < (approximate[:, :, None] == exact[:, None]).any(axis=2).mean() < 0.99
    assert hasher._work(points, candidates, len(candidates)) < len(candidates) / 10


@pytest.mark.parametrize("shard_rows", [100_000, 100], ids=["one shard", "many"])
def test_every_query_gets_k_neighbours_on_skewed_data(spark, shard_rows):
    points = generate_clustered_points(4, 600)
    candidates = generate_clustered_points(5, 9000)
    candidates[::3] = (
        candidates[0] + 1e-3 * np.random.default_rng(6).normal(size=(3000, 12)).round()
    )
    points[::3], points[1:30:3] = candidates[0], 100 * points[1:30:3]
    neighbours = search(spark, points, candidates, 10, shard_rows=shard_rows)
    assert validate_and_compute_hit_rate(neighbours, points, candidates, 10) >= 0.9
    assert (
        search(spark, points, candidates, 10, partitions=5, shard_rows=shard_rows)
        == neighbours
    )


@pytest.mark.parametrize(
    "shard_rows", [1000, 10], ids=["in its cell", "by the exact join"]
)
def test_fallback_completes_lists_with_fewer_than_k_neighbours(
    spark, monkeypatch, shard_rows
):
    single_plane_hasher = ProjectionHash(np.eye(2)[:, :1], np.zeros(1), 0.0)
    monkeypatch.setattr(hashed.ProjectionHash, "tune", lambda *_: single_plane_hasher)
    candidates = np.array([[-1.0, 0], *([1 + n, n % 3] for n in range(30))])
    points = np.array([[-2.0, 0], [20, 1]])
    neighbours = search(spark, points, candidates, 4, shard_rows=shard_rows)
    assert validate_and_compute_hit_rate(neighbours, points, candidates, 4) == 1


def test_handles_fewer_than_k_candidates_and_empty_inputs(spark):
    points = np.array([[0.0, 0], [3, 4]])
    assert search(spark, points, points, 5) == [[(0, 0), (5, 1)], [(0, 1), (5, 0)]]
    assert search(spark, points, points[:0], 5) == [[], []]
    assert search(spark, points[:0], points, 5) == []
    assert search(spark, points[:, :0], points[:, :0], 1) == [[(0, 0)], [(0, 0)]]


def test_market_neighbour_hit_rate_is_at_least_90_percent(spark):
    data_dir = data_folder("sf0.1")
    scores_df = (
        jobs.RiskSpace(spark, data_dir)
        .scores()
        .where("origin = 'market' OR row_id % 100 = 0")
    )
    origin_dfs = (
        scores_df.where(f"origin = '{origin}'") for origin in ("quote", "market")
    )
    quotes, requests = (
        dict(collect_sorted_rows(df, "row_id", "scores")) for df in origin_dfs
    )
    request_indices = {request_id: index for index, request_id in enumerate(requests)}
    edges_df = queries.approx_market_neighbours(spark, data_dir).where(
        "job_number % 100 = 0"
    )
    neighbours = {quote_id: [] for quote_id in quotes}
    for quote_id, _, request_id, distance in sorted(edges_df.collect()):
        neighbours[quote_id].append((distance, request_indices[request_id]))
    points, candidates = (
        np.array(list(scores_by_id.values())) for scores_by_id in (quotes, requests)
    )
    assert (
        validate_and_compute_hit_rate(list(neighbours.values()), points, candidates, 20)
        >= 0.9
    )


def test_shuffles_neighbour_lists_only_for_queries_near_hyperplane(spark, monkeypatch):
    single_plane_hasher = ProjectionHash(np.ones((1, 1)), np.array([199.5]), 5.0)
    monkeypatch.setattr(hashed.ProjectionHash, "tune", lambda *_: single_plane_hasher)
    points = np.arange(400.0)[:, None]
    with capture_shuffles(spark) as shuffles:
        neighbours = search(spark, points, points, 4, shard_rows=200)
    assert validate_and_compute_hit_rate(neighbours, points, points, 4) == 1
    assert (
        max(
            row_count
            for description, row_count in shuffles
            if "hashpartitioning(id#" in description
        )
        == 10
    )
