"""Tests that connected components match a breadth-first search regardless of edge sharding."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from covermill.operators import components
from covermill.operators.components import connected_components
from covermill.operators.reshape import create_literal_df
from covermill.workspace import stage
from tests.support import assert_same, settings


def reference_roots(edges):
    adjacency, roots = defaultdict(list), {}
    for a, b in edges:
        if None not in (a, b):
            adjacency[a].append(b)
            adjacency[b].append(a)
    for root in sorted(adjacency):
        queue = [root]
        for node in queue:
            if node not in roots:
                roots[node] = root
                queue += adjacency[node]
    return [(node, root) for node, root in roots.items() if node != root]


@pytest.fixture
def passes(monkeypatch):
    """Capture the edge DataFrame staged by each pass."""
    staged_dfs = []

    def stage_and_record(df):
        staged_dfs.append(stage(df))
        return staged_dfs[-1]

    monkeypatch.setattr(components, "stage", stage_and_record)
    return staged_dfs


@pytest.mark.parametrize(("shard_nodes", "most_passes"), [(250_000, 1), (40, 12)])
def test_handles_chains_hubs_and_degenerate_edges(
    spark, passes, shard_nodes, most_passes
):
    rng = random.Random(2)
    edges = [
        *pairwise(rng.sample(range(-150, 150), 300)),
        *((rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(200)),
        *((2000, node) for node in range(2001, 2500)),
        *((2**62, node) for node in range(3000, 3900)),
        *[(None, 5), (None, None), (7, 7), (5000, 5001), (5001, 5000), (5000, 5001)],
    ]
    edges_df = create_literal_df(spark, edges, "a long, b long")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        roots_df = connected_components(edges_df, 2000, shard_nodes)
    assert_same(roots_df, reference_roots(edges))
    assert len(passes) <= most_passes
    assert max(staged_df.count() for staged_df in passes) <= len(edges)


def test_empty_graph_returns_no_rows(spark):
    assert connected_components(create_literal_df(spark, [], "a int, b int")).isEmpty()
