"""Pack document pieces into training sequences using sum-of-squares bin packing.

The algorithm is from Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covermill.functions.columns import quoted
from covermill.llm.batches import Batches, split_batches_by_key
from covermill.llm.frames import deal_shards
from covermill.workspace import stage


class SumOfSquaresPacker:
    """Online bin packer that minimizes the sum of squared open-bin counts per gap (free capacity).

    This keeps a few bins available at every gap size, so later items tend to find an exact fit.
    Ties are broken by the smallest gap. A new bin is opened only if no open bin has room: opening
    one early can pay off on an unbounded stream, but a shard ends before that bin is filled.
    """

    def __init__(self, capacity: int) -> None:
        self.bins = 0
        self._capacity = capacity
        # Full and empty bins don't count as open, so the first and last counts are always 0.
        self._counts = np.zeros(capacity + 1, np.int64)
        self._open: dict[int, list[int]] = defaultdict(list)

    def place(self, size: int) -> tuple[int, int]:
        """Place an item of 1 to `capacity` units and return its bin id and offset in that bin."""
        counts, gap = self._counts, self._capacity
        feasible_gaps = np.flatnonzero(counts[size:] > 0) + size
        if len(feasible_gaps):
            removal_delta = 1 - 2 * counts[feasible_gaps]
            insertion_delta = (2 * counts[feasible_gaps - size] + 1) * (
                feasible_gaps > size
            )
            gap = int(feasible_gaps[(removal_delta + insertion_delta).argmin()])
            bin_id = self._open[gap].pop()
            counts[gap] -= 1
        else:
            bin_id, self.bins = self.bins, self.bins + 1
        if gap > size:
            self._open[gap - size].append(bin_id)
            counts[gap - size] += 1
        return bin_id, self._capacity - gap


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    keys: Sequence[str] = ("doc_id", "piece"),
    pieces_per_shard: int = 8192,
) -> DataFrame:
    """Assign each row a sequence_id and an offset in that sequence, using its `length` in tokens.

    Rows are hash-partitioned by `keys` into shards of about `pieces_per_shard` pieces shorter than
    a full sequence. Each shard is therefore a representative sample of lengths, regardless of
    source, and is packed independently in descending order of length, with ties broken by `keys`.
    Pieces are contiguous within a sequence, and the result is independent of input partitioning.

    Duplicate rows are packed separately. Rows whose length is null, below 1 or above `capacity` get
    a null sequence_id and offset. Other columns pass through, but an existing sequence_id or offset
    is overwritten. Empty input returns no rows.
    """
    pieces = pieces.drop("sequence_id", "offset")
    length = F.col("length").cast("long")
    with_sizes = stage(
        pieces.select(
            F.when(length.between(1, capacity), length).otherwise(0).alias("size"),
            F.struct(*map(quoted, pieces.columns)).alias("piece"),
        )
    )
    num_short = with_sizes.where(F.col("size") < capacity).count()
    num_shards = max(
        1,
        ceil(num_short / pieces_per_shard),
        with_sizes.count() // (64 * pieces_per_shard),
    )
    key_columns = [F.col("piece")[key] for key in keys]

    def pack_shards(batches: Batches) -> Batches:
        for (shard,), shard_batches in groupby(
            split_batches_by_key(batches, "shard"), itemgetter(0)
        ):
            packer = SumOfSquaresPacker(capacity)
            for _, batch in shard_batches:
                sizes = batch["size"].to_numpy()
                placements = [
                    packer.place(size) if size else (0, 0) for size in sizes.tolist()
                ]
                bin_ids, offsets = np.array(placements, np.int64).T
                yield pa.record_batch(
                    {
                        "piece": batch["piece"],
                        "sequence_id": pa.array(
                            bin_ids * num_shards + shard, mask=sizes == 0
                        ),
                        "offset": pa.array(offsets, mask=sizes == 0),
                    }
                )

    output_template = with_sizes.selectExpr(
        "piece", "bigint(NULL) AS sequence_id", "bigint(NULL) AS offset"
    )
    return (
        with_sizes.withColumn(
            "shard", F.pmod(F.xxhash64(*key_columns), F.lit(num_shards))
        )
        .transform(deal_shards, num_shards)
        .sortWithinPartitions("shard", F.desc("size"), *key_columns)
        .mapInArrow(pack_shards, output_template.schema)
        .select("piece.*", "sequence_id", "offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Assemble packed `tokenize_and_chunk` output into one row per sequence.

    Each row holds the token ids and document start offsets, which let a trainer mask attention
    across document boundaries. Pieces without a sequence_id are dropped.
    """
    return (
        packed.where("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(
            F.sum("length").alias("length"),
            F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
                "pieces"
            ),
        )
        .selectExpr(
            "sequence_id",
            "length",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        )
    )
