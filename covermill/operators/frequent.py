"""Find frequent values (heavy hitters) in many columns without shuffling all distinct values.

Each task builds a Misra-Gries summary per column. The summaries are mergeable, and the merged
result underestimates a value's count by at most the row count divided by the number of counters
(Agarwal et al., "Mergeable Summaries", 2012). This leaves a bounded set of candidates, which a
second pass counts exactly.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructField, TimestampNTZType, TimestampType

from covermill.functions.columns import quoted
from covermill.operators.reshape import create_literal_df

FrequencySummary = tuple[np.ndarray, np.ndarray]


def find_frequent_values(
    df: DataFrame, min_share: float = 0.005, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return values occurring in at least `min_share` of rows, by default for all atomic columns.

    The result has column_name, value_text, the exact value_count, row_share and value_rank (ties
    get the same rank). Null counts as a value and has a null value_text. Timestamps are formatted
    with microsecond precision.
    """
    if not 0 < min_share <= 1:
        raise ValueError("The share must be above 0 and at most 1")
    fields = df.schema if columns is None else [df.schema[name] for name in columns]
    fields = [field for field in fields if isinstance(field.dataType, AtomicType)]
    size = df.count()
    min_count = math.ceil(Fraction(str(min_share)) * size)
    hash_exprs = [f"xxhash64({quoted(field.name)})" for field in fields]
    candidates = _find_candidate_hashes(
        df.selectExpr(*hash_exprs), min_count, size, math.ceil(2 / min_share)
    )

    entries = [
        F.when(
            F.expr(
                f"{hash_exprs[col_idx]} IN ({', '.join(f'{value}L' for value in hashes)})"
            ),
            F.struct(
                F.lit(col_idx).alias("place"),
                _cast_to_string(fields[col_idx]).alias("value_text"),
            ),
        )
        for col_idx, hashes in candidates.items()
    ]
    entry_array = F.array(*entries).cast(
        "array<struct<place: int, value_text: string>>"
    )
    names = [(col_idx, field.name) for col_idx, field in enumerate(fields)]
    count = F.col("count")
    return (
        df.select(F.inline(entry_array))
        .where("place IS NOT NULL")
        .groupBy("place", "value_text")
        .count()
        .where(count >= min_count)
        .join(
            create_literal_df(df.sparkSession, names, "place int, column_name string"),
            "place",
        )
        .select(
            "column_name",
            "value_text",
            count.alias("value_count"),
            (count / max(size, 1)).alias("row_share"),
            F.rank()
            .over(Window.partitionBy("place").orderBy(count.desc()))
            .alias("value_rank"),
        )
    )


def merge_summaries(
    left: FrequencySummary, right: FrequencySummary, num_counters: int
) -> FrequencySummary:
    """Merge two (values, counts) summaries and prune to at most `num_counters` entries."""
    values, inverse = np.unique(np.append(left[0], right[0]), return_inverse=True)
    counts = np.zeros(len(values), np.int64)
    np.add.at(counts, inverse, np.append(left[1], right[1]))
    return _prune_summary((values, counts), num_counters)


def _prune_summary(summary: FrequencySummary, num_counters: int) -> FrequencySummary:
    values, counts = summary
    if len(counts) > num_counters:
        counts = counts - np.partition(counts, -num_counters - 1)[-num_counters - 1]
    return values[counts > 0], counts[counts > 0]


def _find_candidate_hashes(
    hashed_df: DataFrame, min_count: int, size: int, num_counters: int
) -> dict[int, list[int]]:
    """Map each column index to at most `num_counters` hashes whose count may reach `min_count`.

    Hash collisions only increase a count, so they cause no false negatives.
    """
    num_columns = len(hashed_df.columns)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summaries = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * num_columns
        for batch in batches:
            for col_idx, column in enumerate(batch.columns):
                batch_summary = _prune_summary(
                    np.unique(column.to_numpy(), return_counts=True), num_counters
                )
                summaries[col_idx] = merge_summaries(
                    summaries[col_idx], batch_summary, num_counters
                )
        for col_idx, (values, counts) in enumerate(summaries):
            col_indices = np.full(len(values), col_idx)
            yield pa.record_batch(
                {"place": col_indices, "value": values, "count": counts}
            )

    merged_df = (
        hashed_df.toDF(*map(str, range(num_columns)))
        .mapInArrow(summarize_partition, "place long, value long, count long")
        .groupBy("place", "value")
        .agg(F.sum("count").alias("count"))
    )
    candidates = defaultdict(list)
    for col_idx, value, _ in merged_df.where(
        F.col("count") >= min_count - size // (num_counters + 1)
    ).collect():
        candidates[col_idx].append(value)
    return candidates


def _cast_to_string(field: StructField) -> Column:
    text = F.col(quoted(field.name)).cast("string")
    if not isinstance(field.dataType, TimestampType | TimestampNTZType):
        return text
    seconds, fraction = (F.split_part(text, F.lit("."), F.lit(part)) for part in (1, 2))
    return F.concat(seconds, F.lit("."), F.rpad(fraction, 6, "0"))
