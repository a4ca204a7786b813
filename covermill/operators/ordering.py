"""Skew-resistant deduplication, top-N and running totals that avoid one task per whole group."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covermill.functions.columns import Expression, alias_expressions, as_column, quoted
from covermill.functions.numbers import sum_ignoring_nulls
from covermill.operators.joins import lookup_join
from covermill.workspace import materialize


def nulls_last(column: str) -> list[Column]:
    """Return sort keys for `first_by` that order nulls last."""
    return [F.isnull(column), F.col(column)]


def first_by(
    columns: Iterable[str],
    order: Sequence[Expression],
    last: bool = False,
    where: Expression = "true",
) -> Column:
    """Aggregate to a struct of `columns` from the first (or last) row by `order`.

    All keys sort ascending, with nulls first. The result is null if no row satisfies `where`.
    """
    sort_key = F.when(as_column(where), F.struct(*map(as_column, order)))
    return (F.max_by if last else F.min_by)(F.struct(*map(quoted, columns)), sort_key)


def distinct_on(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Expression],
    last: bool = False,
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first (or last) row by `order`.

    Partial aggregation keeps one row per key and task before the shuffle, so hot keys add no cost.
    Select only the required columns first, as every column is shuffled.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    if not value_cols:
        return rows.distinct()
    deduplicated_df = rows.groupBy(*keys).agg(
        first_by(value_cols, order, last).alias("_chosen")
    )
    return deduplicated_df.select(*keys, "_chosen.*").selectExpr(
        *map(quoted, rows.columns)
    )


def top_n_per_key(
    rows: DataFrame, keys: Sequence[Column | str], order: str, n: int
) -> DataFrame:
    """Return the first `n` rows per key without shuffling all rows of a hot key to one task.

    Spark only applies the limit before the shuffle when `n` is within a configured threshold.
    Above it, the limit is first applied explicitly within each input partition.
    """

    def limit_per_group(df: DataFrame, *group_keys: Column | str) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*group_keys).orderBy(order))
        return (
            df.withColumn("_place", row_number)
            .where(F.col("_place") <= n)
            .drop("_place")
        )

    if n > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = limit_per_group(
            rows.withColumn("_task", F.spark_partition_id()), *keys, "_task"
        )
    return limit_per_group(rows.drop("_task"), *keys)


def top_n_rows(
    rows: DataFrame, order: Sequence[Column | str], n: int, rank_col: str | None = None
) -> DataFrame:
    """Return the first `n` rows by `order`, with a 1-based row number in `rank_col` if given."""
    top_df = rows.orderBy(*order).limit(n)
    return (
        top_df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
        if rank_col
        else top_df
    )


def add_preceding_aggregates(
    rows: DataFrame,
    group_keys: Sequence[str],
    order: Sequence[Column | str],
    sums: Mapping[str, Column | str],
    maxima: Mapping[str, Column | str] | None = None,
) -> DataFrame:
    """Add running sums and maxima within each group, excluding the current row.

    On a group's first row, sums are 0 and maxima are null. `order` must be unique within a group.

    Rows are range-partitioned into roughly equal parts, so a skewed group spans many partitions.
    Each partition computes local running aggregates and combines them with the group's totals from
    earlier partitions. Range boundaries are sampled, so a checkpoint fixes them for both passes.
    """
    values = {**sums, **(maxima or {})}
    agg_fns = {name: F.sum if name in sums else F.max for name in values}
    preceding_frame = (Window.unboundedPreceding, -1)
    local_window = (
        Window.partitionBy("_slice", *group_keys)
        .orderBy(*order)
        .rowsBetween(*preceding_frame)
    )
    offset_window = (
        Window.partitionBy(*group_keys).orderBy("_slice").rowsBetween(*preceding_frame)
    )

    partitioned_df = rows.repartitionByRange(*group_keys, *order)
    checkpointed_df = materialize(
        partitioned_df.withColumn("_slice", F.spark_partition_id())
    )
    agg_exprs = {name: agg_fn(values[name]) for name, agg_fn in agg_fns.items()}
    offsets_df = (
        checkpointed_df.groupBy("_slice", *group_keys)
        .agg(*alias_expressions(agg_exprs))
        .select(
            "_slice",
            *group_keys,
            F.count("_slice").over(offset_window).alias("_earlier_slices"),
            *(
                agg_fn(name).over(offset_window).alias(f"_was_{name}")
                for name, agg_fn in agg_fns.items()
            ),
        )
    )
    # Only a group continued from an earlier partition has an offset: at most one row per partition.
    boundary_offsets_df = F.broadcast(offsets_df.where("_earlier_slices > 0"))

    running_df = checkpointed_df.withColumns(
        {name: expr.over(local_window) for name, expr in agg_exprs.items()}
    )
    return lookup_join(
        running_df, boundary_offsets_df, ["_slice", *group_keys], match_nulls=True
    ).select(
        *rows.columns,
        *(sum_ignoring_nulls([f"_was_{name}", name]).alias(name) for name in sums),
        *(F.greatest(f"_was_{name}", name).alias(name) for name in maxima or ()),
    )
