"""Frequency tables, quantiles, histograms and density curves for charts."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covermill.functions.columns import Expression, alias_expressions, as_column
from covermill.operators.joins import lookup_join
from covermill.operators.ordering import add_preceding_aggregates
from covermill.workspace import materialize, stage

QUARTILES: Mapping[str, float] = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# Beyond this many bandwidths a Gaussian kernel is under 1e-31 of its peak.
_KERNEL_CUTOFF = 12
_NEGLIGIBLE_DENSITY = 1e-12


def frequency_table(
    df: DataFrame,
    columns: Sequence[str],
    count_column: str = "count",
    keep_nulls: bool = True,
) -> DataFrame:
    """Count the rows for each combination of `columns`, returning the result in `count_column`."""
    filtered = df if keep_nulls else df.dropna(subset=list(columns))
    return filtered.groupBy(*columns).agg(F.count("*").alias(count_column))


def crosstab_counts(
    df: DataFrame,
    group_by: Sequence[Column | str],
    conditions: Mapping[str, Expression],
) -> DataFrame:
    """Count the rows matching each named condition per group. Cells with no matches are null."""
    counts = {
        name: F.sum(F.when(as_column(condition), 1))
        for name, condition in conditions.items()
    }
    return df.groupBy(*group_by).agg(*alias_expressions(counts))


def describe_by(
    df: DataFrame,
    group_by: Sequence[str],
    column: str,
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact interpolated quantiles per group.

    Spark's exact percentile buffers all values of a group in one task. This instead ranks the
    distinct values across the cluster and interpolates between those adjacent to each target rank.
    """
    value, frequency, preceding_count, group_size = map(
        F.col, ("_value", "_copies", "_before", "n")
    )
    value_counts = (
        df.select(*group_by, F.col(column).cast("double").alias("_value"))
        .groupBy(*group_by, "_value")
        .agg(F.count(value).alias("_copies"))
    )
    ranked = add_preceding_aggregates(
        value_counts, group_by, ["_value"], {"_before": frequency}
    )
    group_stats = ranked.groupBy(*group_by).agg(
        F.sum(frequency).alias("n"),
        F.try_divide(F.sum(frequency * value), F.sum(frequency)).alias("_mean"),
    )

    def get_value_at_rank(rank: Column) -> Column:
        return F.min(F.when(rank < preceding_count + frequency, value))

    def interpolate_quantile(fraction: float) -> Column:
        rank = (group_size - 1) * float(fraction)
        low = get_value_at_rank(F.floor(rank))
        high = get_value_at_rank(F.ceil(rank))
        return low + (rank - F.floor(rank)) * (high - low)

    sum_of_squares = F.sum(frequency * (value - F.col("_mean")) ** 2)
    return (
        _join_group_stats(ranked, stage(group_stats), group_by)
        .groupBy(*group_by, "n")
        .agg(
            F.max("_mean").alias("mean_value"),
            F.sqrt(F.try_divide(sum_of_squares, group_size - 1)).alias("std_value"),
            F.min(value).alias("min_value"),
            *(
                interpolate_quantile(fraction).alias(name)
                for name, fraction in quantiles.items()
            ),
            F.max(value).alias("max_value"),
        )
    )


def approximate_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    column: str,
    quantiles: Mapping[str, float] = QUARTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute each group's count `n` and approximate quantiles using a mergeable sketch."""
    percentiles = F.percentile_approx(
        F.col(column).cast("double"),
        list(quantiles.values()),
        math.ceil(1 / rank_error),
    )
    quantile_exprs = {name: percentiles[index] for index, name in enumerate(quantiles)}
    return (
        df.dropna(subset=[column])
        .groupBy(*group_by)
        .agg(F.count("*").alias("n"), *alias_expressions(quantile_exprs))
    )


def histogram(
    df: DataFrame,
    axes: Mapping[str, Expression],
    bins: int,
    conditions: Mapping[str, Expression],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Compute a sparse equal-width histogram in one or more dimensions.

    `axes` maps each bin column name to the numeric expression to bin, and `conditions` maps each
    count column name to its condition. Bins are numbered from 0 and span the group's own range,
    which is returned as `<axis>_min` and `<axis>_max`; the maximum falls in the last bin.

    Identical points are pre-aggregated, so one scan of the input gives both range and counts.
    """
    axis_exprs = {axis: as_column(expr).cast("double") for axis, expr in axes.items()}
    points = materialize(
        df.groupBy(*group_by, *alias_expressions(axis_exprs))
        .agg(
            *(
                F.count_if(as_column(condition)).alias(name)
                for name, condition in conditions.items()
            )
        )
        .dropna(subset=list(axes))
    )
    bounds = {
        f"{axis}_{suffix}": agg_func(axis)
        for axis in axes
        for suffix, agg_func in (("min", F.min), ("max", F.max))
    }

    def get_bin_index(axis: str) -> Column:
        low = F.col(f"{axis}_min")
        high = F.col(f"{axis}_max")
        index = F.floor(F.try_divide(bins * (F.col(axis) - low), high - low))
        return F.least(index, F.lit(bins - 1)).cast("int")

    return (
        _join_group_stats(
            points, points.groupBy(*group_by).agg(*alias_expressions(bounds)), group_by
        )
        .groupBy(
            *group_by, *(get_bin_index(axis).alias(axis) for axis in axes), *bounds
        )
        .agg(*(F.sum(name).alias(name) for name in conditions))
    )


def full_histogram(
    df: DataFrame,
    column: str,
    bins: int,
    group_by: Sequence[str] = (),
    count_column: str = "count",
) -> DataFrame:
    """Compute a one-dimensional `histogram` with bin edges, including empty bins."""
    index = F.col("bin_index")
    low = F.col("bin_min")
    high = F.col("bin_max")
    return (
        histogram(df, {"bin": column}, bins, {"_rows": "true"}, group_by)
        .groupBy(*group_by, "bin_min", "bin_max")
        # The collected list is bounded: a group has at most `bins` non-empty bins.
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "_rows"))).alias("_cells")
        )
        .withColumn("bin_index", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
        .select(
            *group_by,
            index,
            (low + (high - low) * index / bins).alias("bin_low"),
            (low + (high - low) * (index + 1) / bins).alias("bin_high"),
            F.coalesce(F.try_element_at("_cells", index), F.lit(0)).alias(count_column),
        )
    )


def density_curve(
    df: DataFrame,
    column: str,
    group_by: Sequence[str],
    bounds: tuple[float | Column, float | Column],
    bw_adjust: float | Column = 1.0,
    points: int = 200,
    scale_within: Sequence[str] | None = None,
) -> DataFrame:
    """Estimate each group's Gaussian kernel `density` on an even grid `x` between the bounds.

    Values outside the bounds are dropped first, and a group needs at least two distinct values.
    The bandwidth is Scott's rule times `bw_adjust`. `bounds` and `bw_adjust` may be columns that
    are constant within a group. With `scale_within`, a subset of `group_by`, curves on the same
    chart are weighted by their share of its observations, so that their combined area is 1.

    Each value contributes only to grid points within the kernel cutoff. `df` is scanned twice.
    """
    kde_params = {"_low": bounds[0], "_high": bounds[1], "_adjust": bw_adjust}
    value, low, high, bandwidth = map(F.col, (column, "_low", "_high", "_width"))
    in_bounds = df.withColumns(
        {name: F.lit(param).cast("double") for name, param in kde_params.items()}
    ).where(value.between(low, high))

    # The window runs after aggregation, over one row per curve.
    chart_window = Window.partitionBy(
        *(group_by if scale_within is None else scale_within)
    )
    curve_stats = stage(
        in_bounds.groupBy(*group_by, *kde_params)
        .agg(
            F.count("*").alias("_size"),
            F.when(F.min(value) < F.max(value), F.stddev_samp(value)).alias("_spread"),
        )
        .withColumn("_chart_size", F.sum("_size").over(chart_window))
        .withColumn("_width", F.expr("_adjust * _spread * pow(_size, -0.2D)"))
        .where("_width > 0")
    )

    def to_grid_position(x: Column) -> Column:
        return (x - low) / (high - low) * (points - 1)

    def evaluate_on_grid(
        source: DataFrame, first: Column, last: Column, height: Column
    ) -> DataFrame:
        indices = F.sequence(first.cast("int"), last.cast("int"))
        return (
            source.withColumn("point_index", F.explode(F.when(first <= last, indices)))
            .withColumn("x", low + (high - low) * F.col("point_index") / (points - 1))
            .select(*group_by, "point_index", "x", height.alias("height"))
        )

    grid_start = F.lit(0)
    grid_end = F.lit(points - 1)
    kernel_radius = _KERNEL_CUTOFF * bandwidth
    kernel = F.exp(-0.5 * ((F.col("x") - value) / bandwidth) ** 2) / (
        bandwidth * math.sqrt(2 * math.pi)
    )
    contributions = evaluate_on_grid(
        _join_group_stats(
            in_bounds.select(*group_by, column), curve_stats, group_by
        ).where("_width > 0"),
        F.greatest(grid_start, F.ceil(to_grid_position(value - kernel_radius))),
        F.least(grid_end, F.floor(to_grid_position(value + kernel_radius))),
        kernel / F.col("_chart_size"),
    )
    density = F.sum("height")
    return (
        contributions.union(
            evaluate_on_grid(curve_stats, grid_start, grid_end, F.lit(0.0))
        )
        .groupBy(*group_by, "point_index", "x")
        .agg(
            F.when(density >= _NEGLIGIBLE_DENSITY, density)
            .otherwise(0.0)
            .alias("density")
        )
    )


def _join_group_stats(
    df: DataFrame, group_stats: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Join one row of statistics per group onto `df`, using null-safe join keys.

    An empty `group_by` treats the whole DataFrame as one group.
    """
    if group_by:
        return lookup_join(df, group_stats, group_by, match_nulls=True)
    stats_struct = group_stats.select(F.struct(*group_stats.columns)).scalar()
    return df.withColumn("_facts", stats_struct).select(*df.columns, "_facts.*")
