"""Detect changes between two table versions, at a cost that scales with the size of the diff.

Each version is summarized by one digest per key range. Digests are order-independent sums, so they
can be aggregated map-side. Rows are then read and joined only for ranges whose digests differ.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from covermill.functions.columns import quoted
from covermill.functions.conditions import all_matches, first_match
from covermill.operators.joins import lookup_join
from covermill.workspace import stage

RANGE_KEYS = 1024
# Changed ranges are pushed down to the scan as at most this many interval predicates.
_INTERVALS = 64


def range_digests(df: DataFrame, key: str, width: int = RANGE_KEYS) -> DataFrame:
    """Compute `low`, `high`, `row_count` and `digest` per range of `width` integer key values.

    A change is missed only if two sums of 64-bit hashes collide.
    """
    if width < 1 or width & (width - 1):
        raise ValueError("The width of a range must be a power of two")
    fields = sorted(df.schema, key=lambda field: field.name)
    values = [
        _encode_for_hashing(_normalize_for_comparison(df, field.name), field.dataType)
        for field in fields
    ]
    schema_signature = F.lit(",".join(field.simpleString() for field in fields))
    low = F.col(key).cast("long").bitwiseAND(-width)
    return df.groupBy(low.alias("low"), low.bitwiseOR(width - 1).alias("high")).agg(
        F.count("*").alias("row_count"),
        F.sum(F.xxhash64(schema_signature, *values).cast("decimal(28)")).alias(
            "digest"
        ),
    )


def build_changed_range_filter(
    old_digests: DataFrame, new_digests: DataFrame, key: str
) -> Callable[[DataFrame], DataFrame]:
    """Compare two `range_digests` outputs and return a filter for rows in the changed ranges."""
    changed_ranges = stage(
        old_digests.unionByName(new_digests)
        .groupBy(*old_digests.columns)
        .count()
        .where("count = 1")
        .select("low", "high")
    )
    min_key, max_key, offset_mask = changed_ranges.selectExpr(
        "min(low)", "max(high)", "max(high - low)"
    ).first()
    if min_key is None:
        return lambda df: df.limit(0)
    buckets = changed_ranges.groupBy(
        F.expr(f"low div {1 + (max_key - min_key) // (_INTERVALS - 1)}")
    )
    bucket_bounds = buckets.agg(F.min("low"), F.max("high")).collect()
    predicates = [F.col(key).between(low, high) for _, low, high in bucket_bounds]
    range_starts = changed_ranges.select(
        F.col("low").bitwiseAND(~offset_mask).alias("_range")
    )

    def filter_to_changed_ranges(df: DataFrame) -> DataFrame:
        candidates = df.where(reduce(operator.or_, predicates))
        candidates_with_range = candidates.withColumn(
            "_range", F.col(key).cast("long").bitwiseAND(~offset_mask)
        )
        return lookup_join(
            candidates_with_range, range_starts, ["_range"], "left_semi"
        ).drop("_range")

    return filter_to_changed_ranges


def detect_row_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Diff two tables on a unique key, returning the key, `change_type` and `changed_columns`.

    The type is "new", "removed" or "changed"; only changed rows list columns, sorted by name.
    Unchanged rows are omitted. Comparison is null-safe, and a null array equals an empty one. A
    column missing from one side is treated as null.
    """
    value_columns = sorted({*old.columns, *new.columns} - {key})

    def prepare_join_side(df: DataFrame, prefix: str) -> DataFrame:
        values = (
            _normalize_for_comparison(df, name).alias(f"{prefix}_{i}")
            for i, name in enumerate(value_columns)
        )
        return df.select(key, F.lit(True).alias(f"is_{prefix}"), *values)

    differences = all_matches(
        {name: f"NOT old_{i} <=> new_{i}" for i, name in enumerate(value_columns)}
    )
    change_type = first_match(
        [("is_old IS NULL", "new"), ("is_new IS NULL", "removed")], "changed"
    )
    changed_columns = F.when(F.col("is_old") & F.col("is_new"), differences).otherwise(
        F.array()
    )
    return (
        prepare_join_side(old, "old")
        .join(prepare_join_side(new, "new"), key, "full")
        .select(
            key,
            change_type.alias("change_type"),
            changed_columns.alias("changed_columns"),
        )
        .where("change_type != 'changed' OR size(changed_columns) > 0")
    )


def _normalize_for_comparison(df: DataFrame, name: str) -> Column:
    if name not in df.columns:
        return F.lit(None)
    value = F.col(quoted(name))
    is_array = isinstance(df.schema[name].dataType, ArrayType)
    return F.when(F.array_size(value) > 0, value) if is_array else value


def _encode_for_hashing(value: Column, data_type: DataType) -> Column:
    """Add null flags and array sizes, since Spark's hash ignores nulls and array boundaries."""
    if isinstance(data_type, ArrayType):
        elements = F.transform(
            value, lambda element: _encode_for_hashing(element, data_type.elementType)
        )
        return F.struct(F.isnull(value), F.array_size(value), elements)
    if isinstance(data_type, StructType):
        encoded_fields = (
            _encode_for_hashing(value[field.name], field.dataType)
            for field in data_type
        )
        return F.struct(F.isnull(value), *encoded_fields)
    return F.struct(F.isnull(value), value)
