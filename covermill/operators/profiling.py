"""Column profiling: null count, distinct count, min, max and mean of each column."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    DataType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from covermill.functions.columns import quoted
from covermill.functions.numbers import ratio, total
from covermill.operators.reshape import create_literal_df


def profile_columns(
    df: DataFrame, columns: Sequence[str] | None = None, exact: bool = True
) -> DataFrame:
    """Return one row of summary statistics per column, by default for all non-nested columns.

    Min and max are computed in the column's native type, then cast to string. Exact distinct counts
    shuffle each distinct value once; `exact=False` approximates them and avoids a large shuffle.
    Columns of the same type are unpivoted and profiled together, so each is scanned once.
    """
    columns_by_type = defaultdict(list)
    for field in (
        df.schema if columns is None else (df.schema[name] for name in columns)
    ):
        if isinstance(field.dataType, AtomicType):
            columns_by_type[field.dataType].append(field.name)
    profiles = (
        _profile(df, names, dtype, exact) for dtype, names in columns_by_type.items()
    )
    return reduce(DataFrame.union, profiles)


def _profile(
    df: DataFrame, columns: Sequence[str], dtype: DataType, exact: bool
) -> DataFrame:
    unpivoted_df = df.unpivot(
        [], [quoted(name) for name in columns], "column_name", "value"
    )
    if exact:
        counts_df = unpivoted_df.groupBy("column_name", "value").agg(
            F.count("*").alias("copies")
        )
        distinct_count = F.count("value")
    else:
        counts_df = unpivoted_df.withColumn("copies", F.lit(1))
        distinct_count = F.approx_count_distinct("value", 0.02)
    column_names_df = create_literal_df(
        df.sparkSession, zip(columns), "column_name string"
    )

    mean = F.lit(None).cast("double")
    if isinstance(dtype, NumericType):
        mean = ratio(
            total("copies * double(value)"), total("copies", "value IS NOT NULL")
        )
    return (
        counts_df.unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            total("copies").alias("row_count"),
            total("copies", "value IS NULL").alias("null_count"),
            distinct_count.alias("distinct_count"),
            _cast_to_string(F.min("value"), dtype).alias("min_value"),
            _cast_to_string(F.max("value"), dtype).alias("max_value"),
            mean.alias("mean_value"),
        )
    )


def _cast_to_string(value: Column, dtype: DataType) -> Column:
    """Cast a value to string, truncating timestamps to whole seconds."""
    text = value.cast("string")
    is_timestamp = isinstance(dtype, TimestampType | TimestampNTZType)
    return F.substring_index(text, ".", 1) if is_timestamp else text
