"""Tests for cross-polytope LSH and embedding deduplication against a brute-force reference."""

from __future__ import annotations

from math import inf, nan

import numpy as np
import pytest

from covermill.llm import embedding_dedup
from covermill.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from covermill.llm.embedding_dedup import find_embedding_duplicates
from covermill.llm.embeddings import unit_rows
from covermill.operators.reshape import create_literal_df
from tests.llm.support import reference_connected_components, with_conflicting_columns
from tests.support import assert_same

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def make_vectors_at_cosine(rng, unit_vectors, cosine):
    """Return a random unit vector with the given cosine similarity to each of `unit_vectors`."""
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = unit_rows(
        orthogonal
        - unit_vectors * (unit_vectors * orthogonal).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_hadamard_transform_matches_matrix_multiplication():
    matrix = np.array(
        [[(-1) ** (i & j).bit_count() for j in range(16)] for i in range(16)]
    )
    values = np.random.default_rng(1).normal(size=(16, 3))
    expected = matrix @ values
    hadamard_transform(values)
    assert values == pytest.approx(expected)


@pytest.mark.parametrize("rows", [1000, 10**7])
def test_pairs_at_threshold_collide_and_unrelated_pairs_do_not(rows):
    rng = np.random.default_rng(2)
    lsh = CrossPolytopeHash.plan(50, rows, 0.9, 0.001, 5, seed=0)
    unit_vectors = unit_rows(rng.normal(size=(1000, 50)))
    buckets = lsh.buckets(unit_vectors)
    neighbor_buckets = lsh.buckets(make_vectors_at_cosine(rng, unit_vectors, 0.9))

    def collision_rate(other_buckets):
        return np.mean(
            [
                not set(a).isdisjoint(b)
                for a, b in zip(buckets, other_buckets, strict=True)
            ]
        )

    assert collision_rate(neighbor_buckets) >= 0.995
    assert collision_rate(neighbor_buckets[::-1]) <= 0.005


def test_dense_clusters_chains_and_borderline_pairs_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base_vectors = unit_rows(rng.normal(size=(300, 48)))
    chain = [base_vectors[2:3]]
    for _ in range(30):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.93))
    vectors = np.concatenate(
        [
            base_vectors,
            make_vectors_at_cosine(rng, base_vectors[[0] * 250], 0.99),
            make_vectors_at_cosine(rng, base_vectors[[0] * 30], 0.9),
            make_vectors_at_cosine(rng, base_vectors[[1] * 120], 0.94),
            base_vectors[[1] * 40],
            make_vectors_at_cosine(rng, base_vectors[10:40], 0.9001),
            make_vectors_at_cosine(rng, base_vectors[40:70], 0.8999),
            *chain,
        ]
    )[1:]
    vectors = rng.permutation(vectors) * 2.0 ** rng.integers(-2, 2, (len(vectors), 1))
    adjacency = unit_rows(vectors) @ unit_rows(vectors).T >= 0.9
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, adjacency[n].sum().item() - 1, root, n == root) for n, root in roots.items()
    ]
    vectors_df = create_literal_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    assert_same(
        find_embedding_duplicates(vectors_df, miss_rate=1e-5, block_rows=40), expected
    )


def test_long_chain_neighbors_are_counted_without_all_pairs_comparison(
    spark, monkeypatch
):
    rng = np.random.default_rng(4)
    chain = [unit_rows(rng.normal(size=(1, 32)))]
    for _ in range(1499):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.93))
    vectors = np.concatenate(chain)
    captured_dfs = []
    original_by_tile = embedding_dedup.by_tile
    monkeypatch.setattr(
        embedding_dedup,
        "by_tile",
        lambda df: captured_dfs.append(df) or original_by_tile(df),
    )
    vectors_df = create_literal_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    match_counts = (vectors @ vectors.T >= 0.9).sum(axis=1).tolist()
    expected = [(n, count - 1, 0, n == 0) for n, count in enumerate(match_counts)]
    assert_same(
        find_embedding_duplicates(vectors_df, miss_rate=1e-5, block_rows=20), expected
    )
    tile_sizes_df = captured_dfs[0].groupBy("bucket", "low", "high").count()
    assert (
        tile_sizes_df.selectExpr("sum(count * count)").first()[0]
        < len(vectors) ** 2 / 10
    )


def test_only_vectors_of_same_dimension_are_linked(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [1.0, 2.1]), (4, [1.0, 2.0, 0.0])]
    rows += [
        (5, [1.0, 2.0, 0.1]),
        (6, [1.0] * 40),
        (7, [1.0] * 39 + [2.0]),
        (7, [1.0, 2.2]),
    ]
    assert_same(
        find_embedding_duplicates(create_literal_df(spark, rows, VECTORS_SCHEMA)).drop(
            "kept"
        ),
        [
            (1, 3, 1),
            (2, 3, 1),
            (3, 3, 1),
            (4, 1, 4),
            (5, 1, 4),
            (6, 1, 1),
            (7, 1, 1),
            (7, 3, 1),
        ],
    )


def test_handles_edge_case_vectors(spark):
    unmatched_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [nan, 1.0],
        [inf, 1.0],
        [1.0],
    ]
    rows = [
        (1, [1e200, 1e200]),
        (2, [1e-200, 1e-200]),
        (3, [-1.0, -1.0]),
        (4, [0.0, 1.0]),
        (4, [0.0, 1.0]),
        (5, [-0.0, 1.0]),
        (None, [1.0, 1.0]),
        *enumerate(unmatched_vectors, 10),
    ]
    vectors_df = with_conflicting_columns(
        create_literal_df(spark, rows, VECTORS_SCHEMA), "kept", "digest"
    )
    assert_same(
        find_embedding_duplicates(vectors_df),
        [
            (1, 1, 1, True),
            (2, 1, 1, False),
            (3, 0, 3, True),
            *[(4, 2, 4, True)] * 2,
            (5, 2, 4, False),
            (None, 0, None, True),
            *((n, 0, n, True) for n in range(10, 18)),
        ],
    )


def test_handles_empty_input(spark):
    assert (
        find_embedding_duplicates(
            create_literal_df(spark, [], VECTORS_SCHEMA)
        ).collect()
        == []
    )
