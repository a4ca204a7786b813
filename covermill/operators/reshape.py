"""DataFrame reshaping: select, cast, union, unnest and pivot."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from covermill.functions.columns import alias_expressions, quoted
from covermill.functions.numbers import finite_or_null
from covermill.schemas import require_columns


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, such as a report scaffold or fitted coefficients.

    Converting through Arrow embeds the rows in the plan, with a known size and no Python worker.
    """
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def select_columns(
    df: DataFrame, keep: Sequence[str], exclude: Sequence[str] = (), mode: str = "quick"
) -> DataFrame:
    """Select the `keep` columns and, in "full" mode, all other columns not in `exclude`.

    `keep` takes precedence over `exclude`. Raises an error if a `keep` column is missing.
    """
    if mode not in ("quick", "full"):
        raise ValueError(f"Unknown mode {mode!r}: use 'quick' or 'full'")
    require_columns(df.columns, keep, "The table")
    other_cols = [
        name for name in df.columns if name not in keep and name not in exclude
    ]
    return df.selectExpr(*map(quoted, [*keep, *other_cols] if mode == "full" else keep))


def normalize_types(
    df: DataFrame, dates: Sequence[str] | None = None, numbers: Sequence[str] = ()
) -> DataFrame:
    """Cast `dates` (by default all timestamp columns) to date and `numbers` to double.

    Unparseable values, NaN and infinities become null. The operation is idempotent.
    """
    if dates is None:
        dates = [name for name, dtype in df.dtypes if dtype.startswith("timestamp")]
    date_casts = {name: df[quoted(name)].try_cast("date") for name in dates}
    double_casts = {
        name: finite_or_null(df[quoted(name)].try_cast("double")) for name in numbers
    }
    return df.withColumns({**date_casts, **double_casts})


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for output. Apply only after any exact arithmetic."""
    decimal_cols = [name for name, dtype in df.dtypes if dtype.startswith("decimal")]
    return df.withColumns(
        {name: F.expr(f"double({quoted(name)})") for name in decimal_cols}
    )


def union_tables(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union tables by column name, prepending `label_col` with each row's source table name."""
    labelled_dfs = (
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )


def duplicate_for_subtotals(df: DataFrame, column: str, label: str) -> DataFrame:
    """Add a copy of each row with `column` set to `label`, so that aggregating yields subtotals."""
    return df.withColumn(
        column, F.explode(F.array(F.col(column).cast("string"), F.lit(label)))
    )


def unnest_history(
    df: DataFrame, key: str, column: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode an array of structs into rows with a zero-based `entry_index` and struct fields."""
    exploded_df = df.select(
        key, *keep, F.posexplode(column).alias("entry_index", "_entry")
    )
    return exploded_df.select(key, *keep, "entry_index", "_entry.*")


def unnest_histories(
    df: DataFrame, key: str, columns: Sequence[str], label_col: str
) -> DataFrame:
    """Apply `unnest_history` to several arrays in one scan, naming the source in `label_col`.

    Struct fields are aligned by name, and missing fields are null.
    """
    struct_types = {name: df.schema[name].dataType.elementType for name in columns}
    fields = (field for struct_type in struct_types.values() for field in struct_type)
    empty_arrays = {
        field.name: F.array().cast(ArrayType(field.dataType)) for field in fields
    }

    def align_fields(name: str) -> Column:
        field_arrays = {field: F.col(name)[field] for field in struct_types[name].names}
        return F.arrays_zip(*alias_expressions({**empty_arrays, **field_arrays})).alias(
            name
        )

    unpivoted_df = df.unpivot(
        key, [align_fields(name) for name in columns], label_col, "_entries"
    )
    return unnest_history(unpivoted_df, key, "_entries", keep=[label_col])


def nest_history(df: DataFrame, entries: DataFrame, key: str, column: str) -> DataFrame:
    """Collect entries into an array of structs and join it to `df`, reversing `unnest_history`.

    The round trip is lossy: an empty array becomes null, and a null entry a struct of nulls.
    """
    entry = F.struct(*entries.drop(key, "entry_index").columns).alias("entry")
    # collect_list is safe here because each array originally fitted in a single row.
    sorted_entries = F.sort_array(F.collect_list(F.struct("entry_index", entry)))
    return df.join(
        entries.groupBy(key).agg(sorted_entries["entry"].alias(column)), key, "left"
    )


def melt_measures(
    df: DataFrame,
    id_cols: Sequence[str],
    measures: Iterable[str],
    name_col: str,
    value_col: str = "value",
    data_type: str = "double",
) -> DataFrame:
    """Unpivot to one row per measure, with its name and its value cast to `data_type`."""
    casts = alias_expressions(
        {measure: f"cast({quoted(measure)} AS {data_type})" for measure in measures}
    )
    return df.unpivot(list(id_cols), casts, name_col, value_col)


def pivot_measures(
    df: DataFrame,
    group_cols: Sequence[str],
    pivot_col: str,
    suffixes: Mapping[str, str],
    measures: Sequence[str],
) -> DataFrame:
    """Pivot to a `<measure>_<suffix>` column for each measure and listed value of `pivot_col`.

    Expects at most one row per group and pivot value.
    """
    wide_df = (
        df.groupBy(*group_cols)
        .pivot(pivot_col, list(suffixes))
        .agg(F.first(F.struct(*measures)))
    )
    measure_exprs = {
        f"{measure}_{suffix}": f"{quoted(value)}.{quoted(measure)}"
        for measure in measures
        for value, suffix in suffixes.items()
    }
    return wide_df.select(*group_cols, *alias_expressions(measure_exprs))
