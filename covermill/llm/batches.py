"""Helpers for iterating over a task's Arrow batches with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]

_ROWS_PER_BATCH = 20_000
_BYTES_PER_BATCH = 8 << 20


def split_batches_by_key(
    batches: Batches, *keys: str
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split sorted batches wherever the integer `keys` change. A key may span several slices."""
    for batch in filter(len, batches):
        key_values = np.stack([batch[key].to_numpy() for key in keys], axis=1)
        boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            yield tuple(key_values[start].tolist()), batch.slice(start, end - start)


def groups(batches: Batches, *keys: str) -> Batches:
    """Regroup sorted batches into one batch per key. Only use this for groups of bounded size."""
    for _, group in groupby(split_batches_by_key(batches, *keys), itemgetter(0)):
        parts = [part for _, part in group]
        yield parts[0] if len(parts) == 1 else pa.concat_batches(parts)


def split_batches_by_size(batches: Batches, column: str, size: int) -> Batches:
    """Split batches into slices with about `size` bytes of `column`, which must have no nulls."""
    for batch in filter(len, batches):
        slice_ids = (
            np.cumsum(pc.binary_length(batch[column]).to_numpy(), dtype=np.int64)
            // size
        )
        boundaries = np.flatnonzero(np.diff(slice_ids)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            yield batch.slice(start, end - start)
        # Python workers are reused across tasks, and Arrow would otherwise retain its peak memory.
        pa.default_memory_pool().release_unused()


def map_records(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply a function that consumes and produces a stream of tuples, using `mapInArrow`.

    Output is flushed once the buffer holds a few megabytes of text or reaches the row limit.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    varlen_indices = [
        i
        for i, field in enumerate(arrow_schema)
        if field.type in (pa.string(), pa.binary())
    ]

    def iter_records(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), 1024):
                columns = batch.slice(start, 1024).columns
                yield from zip(*(column.to_pylist() for column in columns), strict=True)

    def build_batch(records: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            [list(column) for column in zip(*records, strict=True)], arrow_schema
        )

    def process_partition(batches: Batches) -> Batches:
        records, buffered_size = [], 0
        for record in transform(iter_records(batches)):
            records.append(record)
            for i in varlen_indices:
                buffered_size += len(record[i] or "")
            if buffered_size >= _BYTES_PER_BATCH or len(records) == _ROWS_PER_BATCH:
                yield build_batch(records)
                records, buffered_size = [], 0
        if records:
            yield build_batch(records)

    return df.mapInArrow(process_partition, schema)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers uniformly over their range with the SplitMix64 finaliser."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed
