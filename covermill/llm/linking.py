"""Cluster similar items that share a bucket, including heavily skewed buckets.

Pairs are compared within tiles of bounded size and are never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covermill.llm.batches import Batches, groups
from covermill.operators.components import connected_components
from covermill.operators.joins import sort_merge_lookup_join
from covermill.workspace import stage

TILE_KEY_COLUMNS = ("bucket", "low", "high")

# Takes a tile's payloads and returns a function from (row, candidate rows) to a similarity mask.
ComparatorFactory = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]
# Takes items (id, root) and returns edges that connect all similar items with different roots.
Regrouper = Callable[[DataFrame], DataFrame]

# Regrouping a bucket costs about as much as comparing its members against this many blocks.
_REGROUP_THRESHOLD_BLOCKS = 4


def cluster_within_buckets(
    members: DataFrame,
    payloads: DataFrame,
    comparator_factory: ComparatorFactory,
    block_weight: int,
    regroup: Regrouper | None = None,
) -> DataFrame:
    """Return the connected components of similar pairs that share a bucket, as `node` and `root`.

    `members` has columns (bucket, id, weight) and `payloads` has (id, payload); both are read
    twice. The root is the lowest id in a component and has no row of its own.

    Each bucket is hash-partitioned into blocks with a weight of about `block_weight`. The first
    pass compares each block with itself and with the bucket's lowest id, which resolves small
    buckets and clusters large groups of near duplicates in linear time. If a large bucket still
    contains several clusters, a second pass compares everything outside its heaviest cluster with
    every other member. When that would be expensive, `regroup` first splits the members into
    smaller buckets. No similar pair that shares a bucket is missed.
    """
    candidate_buckets = _find_candidate_buckets(members, block_weight)
    candidates = stage(
        sort_merge_lookup_join(members, candidate_buckets, ["bucket"], "inner")
    )
    blocks = F.expr(
        "if(id = leader, sequence(0, blocks - 1), array(pmod(xxhash64(id), blocks)))"
    )
    tile_rows = candidates.select("bucket", "id", F.explode(blocks).alias("low"))
    tile_rows = tile_rows.withColumns({"high": F.col("low"), "root": F.col("id")})
    num_nodes = candidates.count()
    clusters = connected_components(
        _find_spanning_edges(tile_rows, payloads, comparator_factory), num_nodes
    )

    multi_block = candidates.where("blocks > 1").select("bucket", "id", "weight")
    if multi_block.isEmpty():
        return clusters
    multi_root = _find_multi_root_buckets(with_root(multi_block, clusters))
    is_costly = F.col("scattered") > _REGROUP_THRESHOLD_BLOCKS * block_weight
    if regroup and not multi_root.where(is_costly).isEmpty():
        items = stage(
            multi_root.where(is_costly).select("id", "weight", "root").distinct()
        )
        connected = get_cluster_members(connected_components(regroup(items), num_nodes))
        rekeyed = connected.withColumn(
            "bucket", F.xxhash64(F.lit("regrouped"), "bucket")
        )
        regrouped = _find_multi_root_buckets(
            sort_merge_lookup_join(rekeyed, items, ["id"], "inner")
        )
        multi_root = multi_root.where(~is_costly).unionByName(regrouped)
    tile_rows = cross_tiles(
        multi_root, F.col("root") == F.col("heaviest"), block_weight
    )
    merges = connected_components(
        _find_spanning_edges(tile_rows, payloads, comparator_factory), num_nodes
    )
    remapped = with_root(clusters.withColumnRenamed("root", "id"), merges).drop("id")
    return stage(remapped.union(merges))


def with_root(rows: DataFrame, clusters: DataFrame) -> DataFrame:
    """Add the cluster `root` for each row's `id`, or the id itself if no lower id is connected."""
    joined = sort_merge_lookup_join(rows, clusters, {"id": "node"})
    return joined.withColumn("root", F.coalesce("root", "id"))


def get_cluster_members(clusters: DataFrame) -> DataFrame:
    """Return every clustered `id`, including roots, with its cluster's root as the `bucket`."""
    roots = clusters.selectExpr("root AS bucket", "root AS id").distinct()
    return clusters.selectExpr("root AS bucket", "node AS id").union(roots)


def cross_tiles(members: DataFrame, settled: Column, block_weight: int) -> DataFrame:
    """Replicate members (bucket, id, weight) into tiles for pairwise comparison within buckets.

    Each member belongs to one `block` of its bucket. A tile (bucket, low, high) holds two blocks,
    or one if low equals high. Members matching `settled` get separate blocks that are never paired
    with each other; all remaining members share a tile with every member of their bucket.
    """
    flagged = members.withColumn("settled", settled)
    block_counts = flagged.groupBy("bucket").agg(
        F.expr(f"ceil(sum(if(settled, 0, weight)) / {block_weight}) AS open_blocks"),
        F.expr(f"ceil(sum(if(settled, weight, 0)) / {block_weight}) AS settled_blocks"),
    )
    with_counts = sort_merge_lookup_join(flagged, block_counts, ["bucket"])
    block_expr = """
        if(settled, open_blocks, 0) + pmod(xxhash64(id), if(settled, settled_blocks, open_blocks))
    """
    partner_expr = (
        "explode(sequence(0, open_blocks + if(settled, 0, settled_blocks) - 1))"
    )
    return (
        with_counts.where("open_blocks > 0")
        .selectExpr(
            *members.columns, f"{block_expr} AS block", f"{partner_expr} AS partner"
        )
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .drop("partner")
    )


def by_tile(seats: DataFrame) -> DataFrame:
    """Repartition and sort rows by tile key, for use with `groups(batches, *TILE_KEY_COLUMNS)`."""
    return seats.repartition(*TILE_KEY_COLUMNS).sortWithinPartitions(*TILE_KEY_COLUMNS)


def _find_candidate_buckets(members: DataFrame, block_weight: int) -> DataFrame:
    """Return buckets with multiple members, deduplicating those with identical membership."""
    return (
        members.groupBy("bucket")
        .agg(
            F.min("id").alias("leader"),
            F.max("id").alias("last"),
            F.bit_xor(F.xxhash64("id")).alias("roll"),
            F.sum("weight").alias("total"),
        )
        .where("leader < last")
        .groupBy("leader", "last", "roll", "total")
        .agg(F.min("bucket").alias("bucket"))
        .select(
            "bucket", "leader", F.ceil(F.col("total") / block_weight).alias("blocks")
        )
    )


def _find_multi_root_buckets(members: DataFrame) -> DataFrame:
    """Return members of multi-root buckets, with the `heaviest` root and the remaining weight."""
    members = stage(members)
    bucket_stats = (
        members.groupBy("bucket", "root")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("bucket")
        .agg(
            F.expr("max(struct(weight, root)).root AS heaviest"),
            F.expr("sum(weight) - max(weight) AS scattered"),
        )
    )
    return sort_merge_lookup_join(
        members, bucket_stats.where("scattered > 0"), ["bucket"], "inner"
    )


def _find_spanning_edges(
    seats: DataFrame, payloads: DataFrame, comparator_factory: ComparatorFactory
) -> DataFrame:
    """Return, per tile, one edge for each cluster that merges into a cluster with a lower root."""

    def find_edges(batches: Batches) -> Batches:
        edges: set[tuple[int, int]] = set()
        for tile in groups(batches, *TILE_KEY_COLUMNS):
            old_roots = tile["root"].to_numpy()
            new_roots = _merge_clusters(old_roots, comparator_factory(tile["payload"]))
            changed = old_roots != new_roots
            edges.update(
                zip(
                    old_roots[changed].tolist(),
                    new_roots[changed].tolist(),
                    strict=True,
                )
            )
            if len(edges) > 100_000:
                yield _to_edge_batch(edges)
                edges = set()
        if edges:
            yield _to_edge_batch(edges)

    with_payloads = sort_merge_lookup_join(
        seats.select(*TILE_KEY_COLUMNS, "id", "root"), payloads, ["id"], "inner"
    )
    return by_tile(with_payloads.drop("id")).mapInArrow(
        find_edges, "node long, root long"
    )


def _to_edge_batch(edges: set[tuple[int, int]]) -> pa.RecordBatch:
    nodes, roots = np.array(list(edges), np.int64).T
    return pa.record_batch({"node": nodes, "root": roots})


def _merge_clusters(
    roots: np.ndarray, is_similar: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Assign connected rows their lowest root, skipping pairs already in the same cluster."""
    _, codes, cluster_sizes = np.unique(roots, return_inverse=True, return_counts=True)
    order = np.argsort(cluster_sizes[codes], kind="stable")
    roots = roots.copy()
    for start, row in enumerate(order.tolist(), 1):
        candidates = order[start:][roots[order[start:]] != roots[row]]
        if not len(candidates):
            break
        matches = candidates[is_similar(row, candidates)]
        if len(matches):
            merged_roots = np.append(roots[matches], roots[row])
            roots[np.isin(roots, merged_roots)] = merged_roots.min()
    return roots
