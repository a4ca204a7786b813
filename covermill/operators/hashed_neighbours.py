"""Approximate k-nearest-neighbour join using random-projection locality-sensitive hashing (LSH).

1. A few hundred sampled queries are compared with all candidates in one pass. Their exact
   neighbours are used to tune the hyperplanes and the probe range for the target recall.
2. The first bits of a hash code identify a shard. Each query is routed to its home shard and any
   others it probes, where it is compared only with candidates in the probed buckets.
3. Queries with too few neighbours fall back to an exact search, so every query gets a full list.

Large shards are split into several cells, and cells with many queries are searched by several
tasks. Neighbour lists are shuffled and merged only for queries that probe multiple cells.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from covermill.functions.geometry import DECIMALS
from covermill.functions.projections import ProjectionHash, brute_force_knn
from covermill.functions.vectors import to_list_array, as_matrix
from covermill.operators.neighbours import (
    NEIGHBOUR_LIST_SCHEMA,
    TaskAssignment,
    UnpackFn,
    merge_neighbour_lists,
    find_nearest_neighbours,
    search_cells,
)
from covermill.operators.ordering import top_n_per_key
from covermill.workspace import run_concurrently, stage

RECALL = 0.96
SHARD_ROWS = 250_000


def find_approximate_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    recall: float = RECALL,
    shard_rows: int = SHARD_ROWS,
    sample_size: int = 500,
    seed: int = 0,
    unpack: UnpackFn = as_matrix,
) -> DataFrame:
    """Return `distances` and `neighbour_ids` of `k` approximate nearest neighbours per query `id`.

    Inputs and neighbour lists follow `find_nearest_neighbours`, and distances are exact. `recall`
    is the target fraction of results that are true neighbours, estimated on `sample_size` queries.
    Every list has `k` entries, or all candidates if there are fewer. Results are deterministic.

    The sample limits bucket granularity to about 1 / (64 x `sample_size`) of the candidates, so
    increase `sample_size` for hundreds of millions of candidates.
    """
    if k < 1 or not 0 < recall <= 1 or shard_rows < k:
        raise ValueError(
            "The search needs k >= 1, a recall in (0, 1] and shard_rows >= k"
        )
    spark = queries.sparkSession
    queries, candidates = queries.select("id", "vector"), candidates.select(
        "id", "vector"
    )
    eligible_df, (_, query_sample) = run_concurrently(
        spark,
        lambda: stage(
            top_n_per_key(candidates, [F.xxhash64("vector"), "vector"], "id", k)
        ),
        lambda: _sample_vectors(queries, sample_size, unpack),
    )
    num_candidates, candidate_sample = _sample_vectors(
        eligible_df, 8 * sample_size, unpack
    )
    if not (query_sample.size and candidate_sample.size):
        return find_nearest_neighbours(queries, eligible_df, k, unpack=unpack).drop(
            "other_cells", "cell"
        )
    k = min(k, num_candidates)
    ground_truth = find_exact_neighbour_vectors(query_sample, eligible_df, k, unpack)
    hashing = ProjectionHash.tune(
        query_sample, ground_truth, candidate_sample, num_candidates, recall, seed
    )
    shard_bits = min(
        max(math.ceil(math.log2(num_candidates / shard_rows)), 0), len(hashing.offsets)
    )

    @F.arrow_udf("array<int>")
    def get_probe_shards(vectors: pa.Array) -> pa.Array:
        row_indices, shards = hashing.probes(unpack(vectors), shard_bits)
        return to_list_array(
            shards[row_indices.argsort(kind="stable")].astype(np.int32),
            np.bincount(row_indices),
        )

    sharded_df = eligible_df.withColumn("shard", get_probe_shards("vector")[0])
    shard_sizes = np.zeros(1 << shard_bits)
    routed_queries, shard_counts = run_concurrently(
        spark,
        lambda: stage(queries.withColumn("shards", get_probe_shards("vector"))),
        sharded_df.groupBy("shard").count().collect,
    )
    for shard, count in shard_counts:
        shard_sizes[shard] = count
    # Cells are large enough that random assignment leaves at least k candidates in each.
    cells = TaskAssignment(np.ceil(shard_sizes / (2 * shard_rows + 8 * k + 200)))
    cell_candidates = sharded_df.withColumn("cell", cells.one_of("shard"))

    routed_queries = routed_queries.withColumn("shard", F.col("shards")[0])
    needs_exact_search = F.col("shard").isin(np.flatnonzero(shard_sizes < k).tolist())
    lsh_queries = routed_queries.where(~needs_exact_search).withColumn(
        "home", cells.one_of("shard")
    )
    extra_probes = (
        lsh_queries.withColumn("shard", F.explode("shards"))
        .withColumn("cell", cells.each_of("shard"))
        .where("cell != home")
    )

    def search(asked: DataFrame, at_home: bool) -> DataFrame:
        search_fn = partial(
            _search, hashing=hashing, k=k, at_home=at_home, unpack=unpack
        )
        return search_cells(
            asked.select("id", "vector", "cell"),
            cell_candidates,
            search_fn,
            NEIGHBOUR_LIST_SCHEMA,
        )

    home_probes = lsh_queries.withColumnRenamed("home", "cell")
    if cells.starts[-1] > 1:
        is_split_shard = F.col("shard").isin(np.flatnonzero(cells.sizes > 1).tolist())
        is_multi_cell = is_split_shard | (F.array_size("shards") > 1)
        home_lists = search(home_probes.where(is_multi_cell), at_home=True)
        extra_lists = search(extra_probes, at_home=False)
        neighbours = search(home_probes.where(~is_multi_cell), at_home=True).union(
            merge_neighbour_lists(home_lists, extra_lists, k)
        )
    else:
        neighbours = search(home_probes, at_home=True)
    if shard_sizes.min() < k and not routed_queries.where(needs_exact_search).isEmpty():
        exact_lists = find_nearest_neighbours(
            routed_queries.where(needs_exact_search), eligible_df, k, unpack=unpack
        )
        neighbours = neighbours.union(exact_lists.select(neighbours.columns))
    return neighbours


def _sample_vectors(
    df: DataFrame, sample_size: int, unpack: UnpackFn
) -> tuple[int, np.ndarray]:
    """Return the row count and a deterministic sample of about `sample_size` vectors."""
    row_count = df.count()
    sample = df.where(
        F.pmod(F.xxhash64("id"), F.lit(max(row_count, 1))) < sample_size
    ).toArrow()
    return row_count, (
        unpack(sample.sort_by("id")["vector"]) if len(sample) else np.zeros((0, 0))
    )


def find_exact_neighbour_vectors(
    query_vectors: np.ndarray,
    candidates: DataFrame,
    k: int,
    unpack: UnpackFn = as_matrix,
) -> np.ndarray:
    """Return each query's exact `k` nearest neighbour vectors. Requires at least `k` candidates."""
    vector_type = candidates.schema["vector"].dataType.simpleString()
    schema = StructType.fromDDL(
        f"id long, vector {vector_type}, point long, distance double"
    )

    def find_partition_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_candidates = None
        for batch in filter(len, batches):
            combined = pa.concat_batches(
                [batch] if top_candidates is None else [top_candidates, batch]
            ).sort_by("id")
            indices = brute_force_knn(
                query_vectors, unpack(combined["vector"]), min(k, len(combined))
            )
            top_candidates = combined.take(np.unique(indices))
        if top_candidates is not None:
            neighbours = combined.take(indices.ravel())
            query_idx = np.arange(len(query_vectors)).repeat(indices.shape[1])
            distances = np.linalg.norm(
                unpack(neighbours["vector"]) - query_vectors[query_idx], axis=1
            )
            yield pa.record_batch(
                [*neighbours.columns, query_idx, distances], schema.names
            )

    local_top_k = candidates.mapInArrow(find_partition_top_k, schema).withColumn(
        "place", F.struct("distance", "id")
    )
    global_top_k = (
        top_n_per_key(local_top_k, ["point"], "place", k)
        .select("point", "id", "vector")
        .toArrow()
    )
    sorted_top_k = global_top_k.sort_by([("point", "ascending"), ("id", "ascending")])
    return unpack(sorted_top_k["vector"]).reshape(len(query_vectors), k, -1)


def _search(
    asked: pa.Table,
    offered: pa.Table,
    hashing: ProjectionHash,
    k: int,
    at_home: bool,
    unpack: UnpackFn,
) -> pa.Table:
    """Compute one task's neighbour lists for the queries (`asked`) among candidates (`offered`).

    In its home cell, a query with fewer than `k` results falls back to a brute-force search.
    """
    offered = offered.sort_by("id")
    query_vectors = unpack(asked["vector"])
    candidate_vectors = unpack(offered["vector"])
    indices = hashing.closest(query_vectors, candidate_vectors, k)
    if at_home:
        is_incomplete = (indices < 0).any(axis=1)
        indices[is_incomplete] = brute_force_knn(
            query_vectors[is_incomplete], candidate_vectors, k
        )
    indices.sort(axis=1)
    distances = np.empty(indices.shape)
    for start in range(0, len(indices), 256):
        block = slice(start, start + 256)
        diffs = candidate_vectors[indices[block]] - query_vectors[block, None]
        distances[block] = np.sqrt(np.einsum("ijk,ijk->ij", diffs, diffs)).round(
            DECIMALS
        )
    distances[indices < 0] = np.inf
    order = distances.argsort(axis=1, kind="stable")
    distances = np.take_along_axis(distances, order, 1)
    indices = np.take_along_axis(indices, order, 1)
    is_valid = indices >= 0
    return pa.table(
        {
            "id": asked["id"],
            "distances": to_list_array(distances[is_valid], is_valid.sum(axis=1)),
            "neighbour_ids": to_list_array(
                offered["id"].to_numpy()[indices[is_valid]], is_valid.sum(axis=1)
            ),
        }
    )
