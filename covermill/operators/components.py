"""Connected components of a graph given as an edge list.

This is the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond"
(2014), with its small-star step replaced by a stronger one: each task contracts the local
components of a shard. The edge count never grows, and each iteration is staged to shared storage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covermill.operators.joins import sort_merge_lookup_join
from covermill.workspace import stage


def connected_components(
    edge_list: DataFrame, num_nodes: int | None = None, nodes_per_shard: int = 250_000
) -> DataFrame:
    """Map each `node` to its `root`, the lowest id in its connected component.

    `edge_list` has two integer columns. Roots get no row of their own, and edges with a null
    endpoint are ignored. `num_nodes` is an approximate upper bound on the node count and defaults
    to the edge count. It is only used to size the shards, which have about `nodes_per_shard` ids.
    A task buffers about eight times that many edges at a time.
    """
    edges = edge_list.toDF("a", "b").where("a != b")
    edges = edges.selectExpr(
        "bigint(greatest(a, b)) AS node", "bigint(least(a, b)) AS root"
    )
    if num_nodes is None:
        edges = stage(edges)
        num_nodes = edges.count()
    shard_args = 1 + num_nodes // nodes_per_shard, 8 * nodes_per_shard
    edges = _contract_shards(edges, *shard_args)
    while not _is_star_forest(edges):
        edges = _contract_shards(_large_star(edges), *shard_args)
    return edges


def _contract_shards(
    edges: DataFrame, shards: int, max_buffered_edges: int
) -> DataFrame:
    """Contract the edges of each shard locally.

    Edges are sharded by their higher endpoint, so a large component's root doesn't cause skew.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, num_edges = [], 0
        for batch in batches:
            buffer.append(batch)
            num_edges += len(batch)
            if num_edges > max_buffered_edges:
                yield _contract_to_stars(pa.concat_batches(buffer))
                buffer, num_edges = [], 0
        if num_edges:
            yield _contract_to_stars(pa.concat_batches(buffer))

    shard_id = F.pmod(F.xxhash64("node"), F.lit(shards))
    num_partitions = min(
        shards, int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return stage(
        edges.repartitionById(num_partitions, (shard_id % num_partitions).cast("int"))
        .sortWithinPartitions(shard_id, "node")
        .mapInArrow(contract_partition, "node long, root long")
    )


def _contract_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Link each node directly to the lowest id in its component, preserving connectivity."""
    endpoints = np.stack([edges["node"].to_numpy(), edges["root"].to_numpy()])
    ids, endpoints = np.unique(endpoints, return_inverse=True)
    parent = np.arange(len(ids))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
    return pa.record_batch({"node": ids, "root": ids[parent]}).filter(
        ids != ids[parent]
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's higher-id neighbours to the lowest id in its neighbourhood."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    joined = sort_merge_lookup_join(edges, min_neighbours, {"root": "node"})
    return joined.selectExpr("node", "coalesce(lowest, root) AS root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every `node` has exactly one root and is not itself a root."""
    return (
        edges.unpivot([], ["node", "root"], "role", "id")
        .groupBy("id")
        .agg(F.expr("bool_or(role = 'node') AND count(*) > 1").alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )
