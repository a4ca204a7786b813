"""Detect near-duplicate embeddings by cosine similarity."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covermill.functions.vectors import to_list_array
from covermill.llm.batches import Batches, groups
from covermill.llm.cross_polytope import CrossPolytopeHash, padded_width
from covermill.llm.embeddings import (
    to_float64_matrix,
    group_by_dimension,
    nullify_invalid_vectors,
    unit_rows,
    count_vectors_by_dimension,
)
from covermill.llm.linking import (
    TILE_KEY_COLUMNS,
    by_tile,
    get_cluster_members,
    cross_tiles,
    cluster_within_buckets,
)
from covermill.operators.joins import add_group_aggregates, lookup_join
from covermill.workspace import stage

# Block size multiplier for link counting, which needs only one matrix product per tile.
_COUNTING_BLOCKS = 4
_VECTOR_KEY_COLUMNS = ["id", "digest"]


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.9,
    miss_rate: float = 0.001,
    probes: int = 5,
    block_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Return vec_id, n_links, component_id and kept for each (vec_id, embedding) row.

    Vectors are linked if their double-precision cosine similarity is at least `threshold`. n_links
    counts direct links, component_id is the lowest vec_id in the connected component, and that
    vector is marked as kept.

    Identical vectors are deduplicated first. Each vector is then indexed under `probes` buckets per
    cross-polytope LSH table, and candidates sharing a bucket are verified in blocks of
    `block_rows`. The false negative rate is about `miss_rate` for pairs exactly at the threshold,
    regardless of input size, and far lower for more similar pairs. Each verified pair is counted
    once; see `_count_links`.

    Vectors of different dimensions are never linked. A vector that is null or zero, has a null or
    non-finite element, or has no id gets no links and is kept. Duplicate rows are linked to each
    other, and different vectors with the same vec_id share a component. Other columns are ignored,
    and empty input returns no rows.
    """
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie between 0 and 1")
    vectors = nullify_invalid_vectors(embeddings)
    distinct_vectors = stage(
        vectors.where("embedding IS NOT NULL")
        .groupBy(
            F.xxhash64("embedding").alias("digest"), F.col("embedding").alias("payload")
        )
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    )
    counts_by_dimension = count_vectors_by_dimension(distinct_vectors, "payload")
    num_vectors = sum(counts_by_dimension.values())
    lsh_by_width = {
        width: CrossPolytopeHash.plan(
            width, num_vectors, threshold, miss_rate, probes, seed
        )
        for width in set(map(padded_width, counts_by_dimension))
    }

    @F.arrow_udf("array<long>")
    def compute_buckets(payload: pa.Array) -> pa.Array:
        row_order, bucket_lists = [], []
        for indices, matrix in group_by_dimension(payload):
            dimension = matrix.shape[1]
            buckets = lsh_by_width[padded_width(dimension)].buckets(
                unit_rows(matrix)
            ) ^ (dimension << 32)
            bucket_lists.append(
                to_list_array(buckets.ravel(), np.full(len(buckets), buckets.shape[1]))
            )
            row_order.append(indices)
        return pa.concat_arrays(bucket_lists).take(np.concatenate(row_order).argsort())

    lsh_index = stage(
        distinct_vectors.select(
            *_VECTOR_KEY_COLUMNS, compute_buckets("payload").alias("buckets")
        )
    )
    components = cluster_within_buckets(
        lsh_index.selectExpr("explode(buckets) AS bucket", "id", "1 AS weight"),
        distinct_vectors.select("id", "payload"),
        partial(_make_cosine_comparator, threshold=threshold),
        block_rows,
    )
    linked_vectors = stage(
        lookup_join(distinct_vectors, get_cluster_members(components), ["id"], "inner")
    )
    link_counts = stage(_count_links(linked_vectors, lsh_index, threshold, block_rows))
    exact_duplicates = stage(distinct_vectors.where("copies > 1"))
    rows = vectors.withColumn("digest", F.xxhash64("embedding"))
    rows = lookup_join(
        rows, exact_duplicates, {"digest": "digest", "embedding": "payload"}
    )
    rows = rows.withColumn("id", F.coalesce("id", "vec_id"))
    component_sql = "coalesce(component, id)"
    return lookup_join(rows, link_counts, _VECTOR_KEY_COLUMNS).selectExpr(
        "vec_id",
        "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
        f"{component_sql} AS component_id",
        f"vec_id <=> {component_sql} AS kept",
    )


def _make_cosine_comparator(vectors: pa.Array, threshold: float) -> Callable:
    """Build a function that tests one vector's cosine similarity to others against `threshold`.

    A tile only contains mixed dimensions when those vectors share a vec_id.
    """
    dimension_groups = list(group_by_dimension(vectors))
    unit_vectors = np.zeros((len(vectors), dimension_groups[-1][1].shape[1]))
    dimensions = np.zeros(len(vectors))
    for indices, matrix in dimension_groups:
        unit_vectors[indices, : matrix.shape[1]], dimensions[indices] = (
            unit_rows(matrix),
            matrix.shape[1],
        )

    def is_similar(query: int, candidates: np.ndarray) -> np.ndarray:
        return (unit_vectors[candidates] @ unit_vectors[query] >= threshold) & (
            dimensions[candidates] == dimensions[query]
        )

    return is_similar


def _count_links(
    members: DataFrame, lsh_index: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Return each linked vector's `component` and its number of links to rows of other vectors.

    Each pair is verified and counted in its first shared bucket, so the cost of a long chain is
    proportional to its links. By the triangle inequality, two vectors within half the threshold
    angle of a third point are linked. Links within a component's core (the members that close to
    its centroid) are therefore counted without pairwise comparisons, so a dense cluster of
    near-duplicates also takes linear time.
    """

    def count_in_tiles(batches: Batches) -> Batches:
        buffer = []
        for tile in groups(batches, *TILE_KEY_COLUMNS):
            counts = _count_tile_links(tile, threshold)
            buffer.append(
                tile.select(_VECTOR_KEY_COLUMNS).append_column(
                    "links", pa.array(counts)
                )
            )
            if len(buffer) == 256:
                yield pa.concat_batches(buffer)
                buffer = []
        yield from buffer

    flagged_members = stage(
        _with_core_membership(
            members.withColumnRenamed("bucket", "component"), threshold
        )
    )
    bucket_assignments = _assign_counting_buckets(
        flagged_members, lsh_index, block_rows
    ).withColumn("weight", F.lit(1))
    tiles = by_tile(
        cross_tiles(bucket_assignments, F.col("core"), _COUNTING_BLOCKS * block_rows)
    )
    core_rows = F.expr("sum(if(core, copies, 0)) AS core_rows")
    core_links = add_group_aggregates(
        flagged_members.drop("payload"), ["crowd"], core_rows
    ).selectExpr(
        *_VECTOR_KEY_COLUMNS, "if(core, core_rows - copies, 0) AS links", "component"
    )
    tile_links = tiles.mapInArrow(count_in_tiles, "id long, digest long, links long")
    return (
        core_links.unionByName(tile_links, allowMissingColumns=True)
        .groupBy(*_VECTOR_KEY_COLUMNS)
        .agg(F.sum("links").alias("links"), F.min("component").alias("component"))
    )


def _with_core_membership(members: DataFrame, threshold: float) -> DataFrame:
    """Add `crowd`, a (component, dimension) group key, and `core`, true near the group centroid."""

    @F.arrow_udf("boolean")
    def is_near_centroid(payload: pa.Array, centroid: pa.Array) -> pa.Array:
        cosines = np.zeros(len(payload))
        with np.errstate(invalid="ignore"):
            for indices, matrix in group_by_dimension(payload):
                centroids = unit_rows(to_float64_matrix(centroid.take(indices)))
                cosines[indices] = (unit_rows(matrix) * centroids).sum(axis=1)
        return pa.array(cosines > sqrt((1 + threshold) / 2) + 1e-9)

    members = members.withColumn("crowd", F.xxhash64("component", F.size("payload")))
    centroids = (
        members.select("crowd", F.posexplode("payload").alias("axis", "value"))
        .groupBy("crowd", "axis")
        .agg(F.sum("value").alias("value"))
        .groupBy("crowd")
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "value")))["value"].alias(
                "centre"
            )
        )
    )
    with_centroids = lookup_join(members, centroids, ["crowd"])
    return with_centroids.withColumn(
        "core", is_near_centroid("payload", "centre")
    ).drop("centre")


def _assign_counting_buckets(
    members: DataFrame, lsh_index: DataFrame, block_rows: int
) -> DataFrame:
    """Return one row per member and shared `bucket`, listing its `earlier` shared buckets.

    The buckets of a `crowd` group are merged into one if that needs fewer comparisons, or if all
    of its non-core members fit in a single block.
    """
    count_exprs = F.count_if(~F.col("core")).alias("outside"), F.count("*").alias(
        "members"
    )
    large_groups = (
        members.groupBy("crowd").agg(*count_exprs).where(F.col("outside") > block_rows)
    )
    large_groups = stage(
        large_groups.selectExpr("crowd", "double(outside) * members AS all_pairs")
    )
    shared_buckets = F.array("crowd")
    if not large_groups.isEmpty():
        postings = stage(
            lookup_join(members.drop("payload"), large_groups, ["crowd"], "left_semi")
            .join(lsh_index, _VECTOR_KEY_COLUMNS)
            .selectExpr(
                *_VECTOR_KEY_COLUMNS,
                "crowd",
                "core",
                "explode(array_distinct(buckets)) AS bucket",
            )
            .withColumn("bucket", F.xxhash64("crowd", "bucket"))
        )
        candidate_buckets = (
            postings.groupBy("crowd", "bucket")
            .agg(*count_exprs)
            .where("outside > 0 AND members > 1")
        )
        pair_counts = add_group_aggregates(
            candidate_buckets,
            ["crowd"],
            F.expr("sum(double(outside) * members) AS pairs"),
        )
        sparse_buckets = (
            lookup_join(pair_counts, large_groups, ["crowd"])
            .where("pairs < all_pairs")
            .select("bucket")
        )
        bucket_lists = (
            lookup_join(postings, sparse_buckets, ["bucket"], "left_semi")
            .groupBy(*_VECTOR_KEY_COLUMNS)
            .agg(F.sort_array(F.collect_list("bucket")).alias("shared"))
        )
        members = stage(members.join(bucket_lists, _VECTOR_KEY_COLUMNS, "left"))
        shared_buckets = F.coalesce("shared", shared_buckets)
    return (
        members.withColumn("shared", shared_buckets)
        .select("*", F.posexplode("shared").alias("place", "bucket"))
        .withColumn("earlier", F.slice("shared", 1, "place"))
        .select(*_VECTOR_KEY_COLUMNS, "payload", "copies", "core", "bucket", "earlier")
    )


def _count_tile_links(tile: pa.RecordBatch, threshold: float) -> np.ndarray:
    """Count each row's links, weighted by `copies`, skipping pairs that share an earlier bucket."""
    unit_vectors = unit_rows(to_float64_matrix(tile["payload"]))
    blocks = tile["block"].to_numpy()
    low, high = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )
    links = unit_vectors[low] @ unit_vectors[high].T >= threshold
    row_indices = np.repeat(np.arange(len(tile)), tile["earlier"].value_lengths())
    buckets, bucket_indices = np.unique(
        tile["earlier"].flatten().to_numpy(), return_inverse=True
    )
    for start in range(0, len(buckets), 1024):
        membership = np.zeros((len(tile), min(1024, len(buckets) - start)), np.float32)
        in_chunk = bucket_indices // 1024 == start // 1024
        membership[row_indices[in_chunk], bucket_indices[in_chunk] - start] = 1
        membership = membership[:, membership.sum(axis=0) > 1]
        links &= membership[low] @ membership[high].T == 0
    if tile["low"][0] == tile["high"][0]:
        links = np.triu(links, 1)
    copies = tile["copies"].to_numpy()
    counts = np.zeros(len(tile), np.int64)
    counts[low] += links @ copies[high]
    counts[high] += copies[low] @ links
    return counts
