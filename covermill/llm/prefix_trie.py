"""A prefix trie over conversation turns, measuring shared prefixes and potential token savings.

Conversations are sorted by their turns and range-partitioned into shards at sampled boundaries. A
node's members (the conversations with its prefix) are then contiguous, so only nodes on the path
to a boundary can span shards. These nodes, called the skeleton, are broadcast. Each shard computes
all other nodes in one pass over its sorted rows and emits partial metrics for skeleton nodes,
which a single aggregation merges. Boundaries include the conv_id, so even duplicates of one
conversation are spread across shards.

Long conversations are split into bands of turns. Each band is rooted at an anchor: the node where
the previous band ends. An anchor's subtree metrics are computed first and attached to its lowest
conv_id, which propagates them to all ancestors. No task holds more than one band of any path.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from covermill.llm.batches import map_records
from covermill.llm.frames import bounded_sample, deal_shards, text_or_empty
from covermill.operators.joins import lookup_join
from covermill.operators.ordering import add_preceding_aggregates
from covermill.workspace import stage

# Caps the skeleton at this many single-band paths. Larger inputs get larger shards instead.
MAX_SHARDS = 1 << 14
_SAMPLES_PER_SHARD = 8

_SUBTREE_METRICS = ("n_children", "n_leaves", "saved_tokens")
_PARTIAL_NODE_SCHEMA = """
    node_id binary, parent_id binary, band long, depth long, tokens long, conv_id long,
    n_convs long, n_children long, n_leaves long, saved_tokens long, ends array<long>,
    in_skeleton boolean, parent_conv_id long
"""


def number_turns(conversations: DataFrame) -> DataFrame:
    """Map each (conv_id, turn, role, text) row to conv_id, 1-based `depth`, `digest` and `tokens`.

    Turns are ordered by turn, nulls first, with ties broken by role and text. Duplicate rows count
    as separate turns. A null role or text is treated as empty. The 128-bit digest covers the role
    and the full text, and `tokens` counts the words separated by ASCII whitespace. Text is only
    shuffled for tied turns. Rows with a null conv_id are dropped, and other columns are ignored.
    """
    join_keys = ["conv_id", "turn"]
    turns = conversations.select(
        *(F.col(name).cast("long") for name in join_keys),
        *(text_or_empty(name).cast("binary").alias(name) for name in ("role", "text")),
    ).where("conv_id IS NOT NULL")
    duplicate_keys = stage(turns.groupBy(*join_keys).count().where("count > 1"))
    turn_stats = F.arrow_udf(_compute_turn_stats, "digest binary, tokens long")(
        "role", "text"
    )
    # The partition id is only a salt to spread duplicate rows, whose order doesn't matter.
    joined = lookup_join(
        turns.withColumn("copy", F.spark_partition_id()),
        duplicate_keys,
        join_keys,
        match_nulls=True,
    )
    tiebreaker = F.expr("if(count > 1, (role, text), NULL) AS tie")
    hashed = stage(
        joined.select(*join_keys, turn_stats.alias("measured"), "copy", tiebreaker)
    )
    numbered = add_preceding_aggregates(
        hashed, ["conv_id"], ["turn", "tie", "copy"], {"before": F.lit(1)}
    )
    return numbered.selectExpr("conv_id", "before + 1 AS depth", "measured.*")


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct prefix of turns.

    A node's members are the conversations that start with its prefix. `nodes` contains node_id,
    parent_id, `depth`, the `tokens` of the last turn, and:

    - conv_id and parent_conv_id: the lowest member conv_id of the node and of its parent;
    - n_convs and n_children: the number of members and of children;
    - n_leaves: the number of leaves in its subtree, which includes the node itself;
    - saved_tokens: the tokens saved in its subtree by storing each shared turn once.

    The root has depth 0, zero tokens and a null parent. `endings` maps each node_id where
    conversations end to `ends`: sorted lists of conv_ids with non-overlapping ranges.
    """

    nodes: DataFrame
    endings: DataFrame

    @classmethod
    def build(cls, conversations: DataFrame, **layout_options: int) -> PrefixTrie:
        """Build the trie from (conv_id, turn, role, text) rows.

        See `number_turns` for the handling of nulls, ties, duplicate rows, long texts and other
        columns. Empty input produces no nodes, not even a root.
        """
        return cls.from_turns(number_turns(conversations), **layout_options)

    @classmethod
    def from_turns(
        cls,
        turns: DataFrame,
        conv_ids: DataFrame | None = None,
        shard_rows: int = 50_000,
        band_turns: int = 128,
    ) -> PrefixTrie:
        """Build the trie from rows in the `number_turns` schema, plus any `conv_ids` without turns.

        Each shard holds about `shard_rows` bands of at most `band_turns` turns, with at least one
        shard per shuffle partition. Neither setting affects the result.
        """
        bands = stage(_build_path_bands(turns, conv_ids, band_turns))
        deeper_bands = bands.where("band > 0")
        if not deeper_bands.isEmpty():
            deeper_nodes = _merge_partial_nodes(
                _build_shard_nodes(deeper_bands, shard_rows, band_turns)
            )
            bands = stage(
                _propagate_anchor_metrics(
                    bands, deeper_nodes.where("parent_id IS NULL")
                )
            )
        partial_nodes = _build_shard_nodes(bands, shard_rows, band_turns)
        # The anchor of a deeper band duplicates the last node of the previous band.
        nodes = (
            _merge_partial_nodes(partial_nodes)
            .where("band = 0 OR parent_id IS NOT NULL")
            .drop("band")
        )
        return cls(
            nodes, partial_nodes.where("size(ends) > 0").select("node_id", "ends")
        )

    def fingerprinted(self) -> DataFrame:
        """Return the nodes with `ends_sha256`, a hash of the comma-joined conv_ids ending at each.

        The hash must be updated in order, so all lists for a node stream through a single task,
        even for a hot node.
        """

        def hash_endings(rows: Iterator[tuple]) -> Iterator[tuple]:
            for node_id, group in groupby(rows, itemgetter(0)):
                hasher = hashlib.sha256(next(group)[2])
                for _, _, ends in group:
                    hasher.update(b"," + ends)
                yield node_id, hasher.hexdigest()

        sorted_endings = (
            self.endings.selectExpr(
                "node_id", "ends[0] AS low", "binary(array_join(ends, ','))"
            )
            .repartition("node_id")
            .sortWithinPartitions("node_id", "low")
        )
        digests = map_records(
            sorted_endings, hash_endings, "node_id binary, ends_sha256 string"
        )
        joined = self.nodes.join(digests, "node_id", "left")
        return joined.fillna(hashlib.sha256().hexdigest(), ["ends_sha256"])


def _compute_turn_stats(roles: pa.Array, texts: pa.Array) -> pa.Array:
    """Compute each turn's digest and word count. Splitting bytes is much cheaper than a regex."""
    digests, token_counts = [], []
    for role, text in zip(roles.to_numpy(False), texts.to_numpy(False), strict=True):
        digests.append(
            hashlib.sha256(b"%d:%b%b" % (len(role), role, text)).digest()[:16]
        )
        token_counts.append(len(text.split()))
    columns = pa.array(digests, pa.binary()), pa.array(token_counts, pa.int64())
    return pa.StructArray.from_arrays(columns, ["digest", "tokens"])


def _build_path_bands(
    turns: DataFrame, conv_ids: DataFrame | None, width: int
) -> DataFrame:
    """Build one `path` per conv_id and band.

    A path holds two hash halves and a token count for the anchor and for each turn. A turn's hash
    includes its depth, and a node's id is the XOR of the hashes from the root to that node. A full
    band is always followed by another, possibly empty, so that anchors include all their members.
    """
    hash_seeds = {"high": 1, "low": 2}
    steps = turns.selectExpr(
        "conv_id",
        "depth",
        *(
            f"xxhash64({seed}, depth, digest) AS {half}"
            for half, seed in hash_seeds.items()
        ),
        "tokens",
        f"explode(sequence((depth - 1) div {width}, depth div {width})) AS band",
    )
    if conv_ids is not None:
        roots = conv_ids.selectExpr("bigint(conv_id) AS conv_id", "0L AS band").dropna()
        steps = steps.unionByName(roots, allowMissingColumns=True)
    band_filter = f"FILTER (WHERE depth > band * {width})"
    preceding_bands = (
        Window.partitionBy("conv_id")
        .orderBy("band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    anchor_hash = [
        F.coalesce(F.bit_xor(half).over(preceding_bands), F.lit(0))
        for half in hash_seeds
    ]
    band_steps = F.expr(
        "flatten(transform(steps, step -> array(step.high, step.low, step.tokens)))"
    )
    return (
        steps.groupBy("conv_id", "band")
        .agg(
            F.expr(
                f"sort_array(collect_list(struct(depth, high, low, tokens)) {band_filter}) AS steps"
            ),
            *(
                F.expr(f"bit_xor({half}) {band_filter} AS {half}")
                for half in hash_seeds
            ),
        )
        .select(
            F.concat(F.array(*anchor_hash, F.lit(0)), band_steps).alias("path"),
            "conv_id",
            "band",
            *(F.lit(0).cast("long").alias(name) for name in _SUBTREE_METRICS),
        )
    )


def _propagate_anchor_metrics(bands: DataFrame, anchors: DataFrame) -> DataFrame:
    """Propagate each anchor's subtree metrics to the earlier bands of its lowest conv_id."""
    join_keys = ["conv_id", "band"]
    deepest_first = Window.partitionBy("conv_id").orderBy(F.desc("band"))
    deeper_bands = deepest_first.rowsBetween(Window.unboundedPreceding, -1)
    return (
        bands.drop(*_SUBTREE_METRICS)
        .join(anchors.select(*join_keys, *_SUBTREE_METRICS), join_keys, "left")
        .select(
            "path",
            *join_keys,
            F.lag("n_children").over(deepest_first).alias("n_children"),
            *(
                F.sum(name).over(deeper_bands).alias(name)
                for name in ("n_leaves", "saved_tokens")
            ),
        )
        .fillna(0, list(_SUBTREE_METRICS))
    )


def _build_shard_nodes(bands: DataFrame, shard_rows: int, width: int) -> DataFrame:
    """Return complete shard-local nodes, plus a partial per skeleton node and shard it spans."""
    spark = bands.sparkSession
    num_bands = bands.count()
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    boundaries = _sample_shard_boundaries(
        bands, min(max(num_partitions, num_bands // shard_rows), MAX_SHARDS)
    )
    # A boundary is the first row of its shard. A node is owned by the last shard with its members.
    owner_shards = {
        node: shard
        for shard, (path, _) in enumerate(boundaries, 1)
        for node, _ in _iter_path_nodes(path)
    }
    skeleton = spark.sparkContext.broadcast((boundaries, owner_shards))

    def assign_shards(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((bisect_right(skeleton.value[0], row[:2]), *row) for row in rows)

    def traverse_shards(rows: Iterator[tuple]) -> Iterator[tuple]:
        for shard, group in groupby(rows, itemgetter(0)):
            yield from _traverse_shard(group, shard, skeleton.value[1], width)

    bands_with_shard = map_records(
        bands, assign_shards, f"shard long, {bands.schema.toNullable().toDDL()}"
    )
    shards = deal_shards(bands_with_shard, len(boundaries) + 1)
    return stage(
        map_records(
            shards.sortWithinPartitions("shard", "path", "conv_id"),
            traverse_shards,
            _PARTIAL_NODE_SCHEMA,
        )
    )


def _sample_shard_boundaries(
    bands: DataFrame, num_shards: int
) -> list[tuple[list[int], int]]:
    """Pick fewer than `num_shards` (path, conv_id) boundaries, evenly spaced in a sorted sample."""
    sample = bounded_sample(
        bands, F.struct("conv_id", "band"), _SAMPLES_PER_SHARD * num_shards - 1
    )
    boundaries = (
        sample.coalesce(1)
        .sortWithinPartitions("path", "conv_id")
        .select("path", "conv_id", (F.monotonically_increasing_id() + 1).alias("place"))
        .where(F.col("place") % _SAMPLES_PER_SHARD == 0)
    )
    return sorted((path, conv_id) for path, conv_id, _ in boundaries.collect())


def _iter_path_nodes(path: Sequence[int]) -> Iterator[tuple[tuple[int, bool], int]]:
    """Yield ((node_id, is_anchor), tokens) for each node on a path."""
    node_id = 0
    for offset in range(0, len(path), 3):
        high, low, tokens = path[offset : offset + 3]
        node_id ^= high % 2**64 << 64 | low % 2**64
        yield (node_id, offset == 0), tokens


@dataclass(slots=True)
class _OpenNode:
    """A node on the current traversal path, with metrics accumulated from its closed children."""

    key: tuple[int, bool]
    band: int
    tokens: int
    conv_id: int
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    is_childless: bool = True
    ends: list[int] = field(default_factory=list)
    # Child rows buffered until this node's lowest conv_id is known.
    waiting: list[tuple] = field(default_factory=list)


def _traverse_shard(
    rows: Iterator[tuple],
    shard: int,
    owner_shards: Mapping[tuple[int, bool], int],
    width: int,
) -> Iterator[tuple]:
    """Traverse a shard's sorted bands and yield `_PARTIAL_NODE_SCHEMA` rows.

    Once-per-node contributions are counted only in the node's owner shard. Conversations that end
    at a node sort before its children, so the owner shard can tell whether the node is a leaf.
    """
    stack: list[_OpenNode] = []

    def close_node() -> Iterator[tuple]:
        node = stack.pop()
        parent = stack[-1] if stack else None
        is_owner = owner_shards.get(node.key, shard) == shard
        node.n_leaves += is_owner and node.is_childless
        node.saved_tokens += (node.n_convs - is_owner) * node.tokens
        yield from ((*child, node.conv_id) for child in node.waiting)
        row = (
            node.key[0].to_bytes(16),
            parent and parent.key[0].to_bytes(16),
            *(
                node.band,
                node.band * width + len(stack),
                node.tokens,
                node.conv_id,
                node.n_convs,
            ),
            *(
                node.n_children,
                node.n_leaves,
                node.saved_tokens,
                node.ends,
                node.key in owner_shards,
            ),
        )
        if parent and parent.key not in owner_shards:
            parent.waiting.append(row)
        else:
            yield *row, None
        if parent:
            parent.conv_id, parent.is_childless = (
                min(parent.conv_id, node.conv_id),
                False,
            )
            parent.n_convs += node.n_convs
            parent.n_children += is_owner
            parent.n_leaves += node.n_leaves
            parent.saved_tokens += node.saved_tokens

    for _, path, conv_id, band, n_children, n_leaves, saved_tokens in rows:
        for level, (key, tokens) in enumerate(_iter_path_nodes(path)):
            if level == len(stack) or stack[level].key != key:
                while len(stack) > level:
                    yield from close_node()
                stack.append(_OpenNode(key, band, tokens, conv_id))
        last_node = stack[-1]
        last_node.n_convs += 1
        last_node.n_children += n_children
        last_node.n_leaves += n_leaves
        last_node.saved_tokens += saved_tokens
        if len(stack) > width:
            last_node.is_childless = False
        else:
            last_node.ends.append(conv_id)
    while stack:
        yield from close_node()


def _merge_partial_nodes(partial_nodes: DataFrame) -> DataFrame:
    """Aggregate the partial skeleton nodes and fill in parent_conv_id for their children."""
    skeleton = (
        partial_nodes.where("in_skeleton")
        .groupBy("node_id", "parent_id", "band", "depth", "tokens")
        .agg(
            F.min("conv_id").alias("conv_id"),
            *(F.sum(name).alias(name) for name in ("n_convs", *_SUBTREE_METRICS)),
        )
    )
    complete_nodes = partial_nodes.where("NOT in_skeleton").drop("in_skeleton", "ends")
    nodes = complete_nodes.unionByName(skeleton, allowMissingColumns=True)
    parents = skeleton.selectExpr("node_id AS parent_id", "band", "conv_id AS smallest")
    return (
        nodes.join(F.broadcast(parents), ["parent_id", "band"], "left")
        .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "smallest"))
        .select(nodes.columns)
    )
