"""Tests comparing the nearest-neighbour join with a brute-force search."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from covermill.functions import geometry
from covermill.operators import neighbours
from covermill.operators.reshape import create_literal_df
from tests.support import assert_same, closest_pairs, settings, capture_shuffles


def generate_points(seed, size, dimensions=6):
    """Generate points on a coarse grid with many ties. A third are identical; two are outliers."""
    rng = np.random.default_rng(seed)
    points = rng.integers(0, 4, (size, dimensions)) + 9.0 * rng.integers(
        0, 2, (size, 1)
    )
    points[: size // 3] = 1.0
    points[-2:] *= 1000
    return rng.permutation(points)


def search(spark, queries, candidates, ids, **options):
    schema = "id long, vector array<double>"
    queries_df = create_literal_df(spark, enumerate(queries.tolist()), schema)
    candidates_df = create_literal_df(
        spark, zip(ids, candidates.tolist(), strict=True), schema
    )
    rows = sorted(
        neighbours.find_nearest_neighbours(
            queries_df, candidates_df, **options
        ).collect()
    )
    assert [row["id"] for row in rows] == list(range(len(queries)))
    return [
        list(zip(row["distances"], row["neighbour_ids"], strict=True)) for row in rows
    ]


@pytest.mark.parametrize(
    ("candidates", "cell_size", "sample"),
    [
        (3000, 32_768, 2**19),
        (3000, 100, 2**19),
        (3000, 100, 200),
        (400, 10, 2**19),
        (4, 10, 200),
    ],
    ids=[
        "one cell",
        "many cells",
        "oversized cells",
        "cells smaller than k",
        "fewer than k",
    ],
)
def test_join_matches_brute_force(spark, monkeypatch, candidates, cell_size, sample):
    monkeypatch.setattr(neighbours, "_SAMPLE_PER_CUT", sample)
    monkeypatch.setattr(neighbours, "_QUERIES_PER_TASK", (60, 60))
    queries = generate_points(1, 200)
    candidate_points = generate_points(2, candidates)
    ids = np.random.default_rng(3).permutation(candidates) + 2**60
    actual = search(spark, queries, candidate_points, ids, k=10, cell_size=cell_size)
    assert actual == list(closest_pairs(queries, candidate_points, ids, 10))


def test_oversized_cells_are_split_until_within_size_limit(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_SAMPLE_PER_CUT", 300)
    points = np.random.default_rng(4).normal(size=(8000, 4))
    candidates_df = create_literal_df(
        spark, enumerate(points.tolist()), "id long, vector array<double>"
    )
    partitioned_df, cells = neighbours._partition_candidates(candidates_df, 100)
    cell_ids = np.array(
        [cell for _, cell in sorted(partitioned_df.select("id", "cell").collect())]
    )
    assert np.bincount(cell_ids).max() <= 200
    for cell, box in cells.boxes.items():
        assert box.distance(points[cell_ids == cell]).max() < 1e-9


def test_handles_empty_queries_or_candidates(spark):
    points = generate_points(1, 30)
    assert search(spark, points, points[:0], []) == [[]] * 30
    assert search(spark, points[:0], points, range(30), k=2, cell_size=4) == []


def test_slack_bounds_approximation_error(spark):
    rng = np.random.default_rng(7)
    queries = rng.normal(size=(150, 5))
    candidates = rng.normal(size=(4000, 5))
    ids = np.arange(4000)
    actual = np.array(
        search(spark, queries, candidates, ids, k=10, slack=0.5, cell_size=200)
    )
    exact = np.array(list(closest_pairs(queries, candidates, ids, 10)))
    assert (actual[..., 0] <= 1.5 * exact[..., 0] + 1e-5).all()
    assert (actual[..., 0] <= exact[:, -1:, 0]).mean() > 0.95
    true_distances = np.linalg.norm(
        candidates[actual[..., 1].astype(int)] - queries[:, None], axis=2
    )
    assert actual[..., 0] == pytest.approx(true_distances, abs=1e-6)


@pytest.mark.parametrize("offset", [0, 1e4], ids=["near the origin", "far from it"])
@pytest.mark.parametrize("dimensions", [0, 1, 20])
def test_task_local_search_matches_brute_force(dimensions, offset):
    queries = generate_points(1, 150, dimensions) + offset
    candidates = generate_points(2, 9000, dimensions) + offset
    distances, indices, _ = geometry.closest(queries, candidates, 20, np.inf, 0.0)
    exact = np.array(
        list(closest_pairs(queries, candidates, np.arange(len(candidates)), 20))
    )
    assert (distances == exact[..., 0]).all()
    assert (indices == exact[..., 1]).all()


def test_aggregation_avoids_shuffling_one_row_per_neighbour(spark):
    points_df = spark.range(1000).selectExpr("id", "array(double(id)) AS vector")
    values_df = spark.range(990).selectExpr("id", "2 * id AS cell")
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), capture_shuffles(spark) as shuffles:
        neighbours_df = neighbours.find_nearest_neighbours(
            points_df, points_df, k=11, cell_size=300
        )
        means = neighbours.aggregate_neighbours(
            neighbours_df, values_df, F.avg("cell")
        ).toArrow()
    starts = np.clip(np.arange(1000) - 5, 0, 989)
    expected = [
        (n, 11, float(start + min(start + 10, 989))) for n, start in enumerate(starts)
    ]
    assert_same(means, expected)
    assert max(row_count for _, row_count in shuffles) < 2000


def test_duplicate_queries_keep_passthrough_columns_and_get_neighbour_details(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "_QUERIES_PER_TASK", (60, 60))
    queries = generate_points(1, 300)
    candidates = generate_points(2, 600)
    schema = "id long, vector array<double>"
    queries_df = create_literal_df(spark, enumerate(queries.tolist()), schema)
    neighbours_df = neighbours.find_nearest_neighbours(
        queries_df.selectExpr("100 * id AS id", "vector", "-id AS task"),
        create_literal_df(spark, enumerate(candidates.tolist()), schema),
        k=10,
        cell_size=150,
        carry=["task"],
        details=spark.range(1, 500).selectExpr("id", "2 * id AS cell"),
    )
    sums_df = neighbours.aggregate_neighbours(
        neighbours_df, None, F.sum("cell"), carry=["task"]
    )
    expected = [
        (
            100 * n,
            -n,
            10,
            sum(
                2 * int(neighbour_id) for _, neighbour_id in pairs if neighbour_id < 500
            )
            or None,
        )
        for n, pairs in enumerate(
            closest_pairs(queries, candidates, np.arange(600), 10)
        )
    ]
    assert_same(sums_df, expected)


@pytest.mark.parametrize("scale", [1e-4, 1, 1e5])
def test_prefilter_limits_ranked_candidates_without_losing_neighbours(
    monkeypatch, scale
):
    rng = np.random.default_rng(8)
    widths = []
    original_partition = np.partition
    queries = scale * rng.normal(size=(300, 20))
    candidates = scale * rng.normal(size=(5000, 20))
    exact = np.array(
        list(closest_pairs(queries, candidates, np.arange(len(candidates)), 20))
    )

    def partition_spy(values, kth, axis):
        widths.append(values.shape[axis])
        return original_partition(values, kth, axis)

    monkeypatch.setattr(np, "partition", partition_spy)
    assert (
        geometry.closest(queries, candidates, 20, np.inf, 0.0)[1] == exact[..., 1]
    ).all()
    assert max(widths) <= 64
