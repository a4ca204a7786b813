"""Tests for splitting skewed buckets into tiles and computing connected components."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

from pyspark.sql import functions as F

from covermill.llm.linking import TILE_KEY_COLUMNS, cross_tiles, cluster_within_buckets
from covermill.operators.components import connected_components
from covermill.operators.reshape import create_literal_df
from covermill.workspace import stage
from tests.llm.support import reference_connected_components
from tests.support import capture_broadcasts, settings


def make_tiles(spark, size, num_unresolved):
    members_df = spark.range(size).selectExpr("7L AS bucket", "id", "1 AS weight")
    tiles = defaultdict(list)
    for row in cross_tiles(members_df, F.col("id") >= num_unresolved, 50).collect():
        tiles[tuple(row[name] for name in TILE_KEY_COLUMNS)].append((row.id, row.block))
    return tiles


def test_each_pair_with_unresolved_member_is_compared_exactly_once(spark):
    pair_counts = Counter(
        (left_id, right_id)
        for (_, low, high), tile_members in make_tiles(spark, 400, 130).items()
        for (left_id, left_block), (right_id, right_block) in combinations(
            sorted(tile_members), 2
        )
        if low == high or left_block != right_block
    )
    assert pair_counts == Counter(
        pair for pair in combinations(range(400), 2) if pair[0] < 130
    )


def test_mostly_resolved_bucket_splits_into_small_tiles_with_low_replication(spark):
    tile_sizes = list(map(len, make_tiles(spark, 30_000, 3).values()))
    assert max(tile_sizes) < 100
    assert sum(tile_sizes) < 33_000


def test_chains_and_hubs_are_connected_across_many_shards(spark):
    rng = random.Random(1)
    edges = [*pairwise(rng.sample(range(300), 300)), (7, 7), (-5, 2**62), (2**62, -5)]
    edges += [(999, leaf) for leaf in range(300, 800)]
    edges += [tuple(rng.choices(range(1000, 1500), k=2)) for _ in range(300)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        components_df = connected_components(
            create_literal_df(spark, edges, "a long, b long"), 1500, 20
        )
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(components_df.collect()) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


def test_members_exploded_from_a_small_file_are_not_broadcast(spark):
    items_df = stage(spark.range(2000).selectExpr("id", "id div 2 AS payload"))
    members_df = items_df.selectExpr(
        "*", "explode(sequence(1, 32)) AS band"
    ).selectExpr("xxhash64(band, payload) AS bucket", "id", "1 AS weight")
    with capture_broadcasts(spark) as broadcasts:
        clusters_df = cluster_within_buckets(
            members_df,
            items_df,
            lambda _: lambda index, candidates: candidates >= 0,
            50,
        )
        assert sorted(clusters_df.collect()) == [
            (root + 1, root) for root in range(0, 2000, 2)
        ]
    assert not broadcasts
