"""Tests comparing the permutation index with brute-force nearest neighbour search."""

from __future__ import annotations

from collections import defaultdict
from math import inf, nan

import numpy as np
import pytest

from covermill.llm import queries
from covermill.llm.permutation_index import PermutationIndex, footrule_distance
from covermill.llm.tables import read_corpus
from covermill.operators.reshape import create_literal_df
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same, data_folder

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def validate_and_compute_recall(results_df, points, query_stride):
    """Validate the scores and their ranking, then return recall@10."""
    results_by_query, hits = defaultdict(list), []
    for query_id, rank, neighbour_id, score in sorted(results_df.collect()):
        results_by_query[query_id].append((score, neighbour_id))
        assert rank == len(results_by_query[query_id])
    assert list(results_by_query) == list(range(0, len(points), query_stride))
    for query_id, results in results_by_query.items():
        distances = np.linalg.norm(points - points[query_id], axis=1)
        distances[query_id] = inf
        scores, neighbour_ids = zip(*results, strict=True)
        assert results == sorted(results) and len(set(neighbour_ids)) == 10
        assert scores == pytest.approx(distances[list(neighbour_ids)], rel=1e-12)
        hits += np.isin(
            np.argsort(distances, kind="stable")[:10], neighbour_ids
        ).tolist()
    return np.mean(hits)


def test_computes_footrule_distance_from_prefixes():
    rng = np.random.default_rng(1)
    permutations = np.array([rng.permutation(20) for _ in range(50)], np.int16)
    positions = np.minimum(np.argsort(permutations, axis=1), 6)
    actual = footrule_distance(permutations[:, :6], permutations[:7, :6], 20)
    assert (
        actual.tolist() == np.abs(positions - positions[:7, None]).sum(axis=2).tolist()
    )


def test_recall_across_shards_with_one_third_duplicates(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(6000, 32))
    points[rng.random(6000) < 1 / 3] = points[0].copy()
    vectors_df = create_literal_df(spark, enumerate(points.tolist()), VECTORS_SCHEMA)
    index = PermutationIndex.build(vectors_df, sample_rows=1500, shard_rows=600)
    shard_sizes = index.spaces[32].entries.groupBy("shard").count().collect()
    assert max(size for _, size in shard_sizes) < 700
    query_df = vectors_df.where("vec_id % 50 = 0")
    recall = validate_and_compute_recall(index.search(query_df), points, 50)
    assert recall >= 0.9
    assert index.recall(query_df) == pytest.approx(recall)


def test_search_probes_few_cells_on_clustered_data(spark):
    rng = np.random.default_rng(3)
    points = (
        100
        + 10 * rng.normal(size=(30, 16)).repeat(100, 0)
        + rng.normal(size=(3000, 16))
    )
    vectors_df = create_literal_df(spark, enumerate(points.tolist()), VECTORS_SCHEMA)
    index = PermutationIndex.build(vectors_df, pivots=128, prefix=16, shard_rows=50)
    assert index.spaces[16].reach <= 12
    assert (
        validate_and_compute_recall(
            index.search(vectors_df.where("vec_id % 20 = 0")), points, 20
        )
        >= 0.95
    )


def test_scan_fraction_decreases_as_table_grows(spark):
    rng, scan_fractions = np.random.default_rng(4), []
    for size in (10_000, 40_000):
        points = rng.normal(size=(size, 16))
        vectors_df = create_literal_df(
            spark, enumerate(points.tolist()), VECTORS_SCHEMA
        )
        index = PermutationIndex.build(vectors_df)
        query_df = vectors_df.where("vec_id % 200 = 0")
        assert validate_and_compute_recall(index.search(query_df), points, 200) >= 0.9
        scan_fractions.append(index.share_read(query_df))
    assert scan_fractions[1] < 0.75 * scan_fractions[0] < 0.25


def test_search_only_matches_vectors_of_same_dimension(spark):
    rows = [(n, [1.0, 0.0, n]) for n in (1, 2, 4)] + [(5, [3.0, 4.0]), (6, [3.0, 4.0])]
    index = PermutationIndex.build(create_literal_df(spark, rows, VECTORS_SCHEMA))
    query_df = create_literal_df(
        spark, [rows[0], rows[3], (5, [9.0, 9.0]), (7, [1.0])], VECTORS_SCHEMA
    )
    assert_same(index.search(query_df), [(1, 1, 2, 1), (1, 2, 4, 3), (5, 1, 6, 0)])


def test_recall_on_sample_corpus(spark):
    data_dir = data_folder("sf0.1")
    rows = sorted(read_corpus(spark, data_dir, "embeddings").collect())
    points = np.array([row.embedding for row in rows])
    assert (
        validate_and_compute_recall(
            queries.embedding_neighbours(spark, data_dir), points, 100
        )
        >= 0.9
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [nan, 1.0],
        [1.0, -inf],
        [1.0, 1.0, 1.0],
    ]
    rows = [(3, [1.0, 1.0]), (2, [1.0, 1.0]), (1, [4.0, 5.0]), (None, [1.0, 2.0])]
    vectors_df = create_literal_df(
        spark, [*rows, *enumerate(invalid_vectors, 10)], VECTORS_SCHEMA
    )
    vectors_df = with_conflicting_columns(vectors_df, "permutation", "score")
    assert_same(
        PermutationIndex.build(vectors_df).search(vectors_df),
        [
            (1, 1, 2, 5),
            (1, 2, 3, 5),
            (2, 1, 3, 0),
            (2, 2, 1, 5),
            (3, 1, 2, 0),
            (3, 2, 1, 5),
        ],
    )


def test_duplicate_rows_count_once(spark):
    vectors_df = create_literal_df(spark, [(1, [1.0]), (2, [3.0])] * 2, VECTORS_SCHEMA)
    assert_same(
        PermutationIndex.build(vectors_df).search(vectors_df),
        [(1, 1, 2, 2), (2, 1, 1, 2)],
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0])]])
def test_search_returns_no_rows_without_neighbours(spark, rows):
    vectors_df = create_literal_df(spark, rows, VECTORS_SCHEMA)
    assert PermutationIndex.build(vectors_df).search(vectors_df).collect() == []
