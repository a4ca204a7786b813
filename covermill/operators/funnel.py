"""Conversion funnel reports (quote, price viewed, lead, policy) that count each prospect once.

Weights are computed before any breakdown by channel or flag. A prospect can therefore be split
across report rows, and the rows still add up to the total.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covermill.errors import SchemaError
from covermill.functions.columns import Expression, complex_literal
from covermill.functions.conditions import pack_flags
from covermill.functions.numbers import share, total, totals
from covermill.operators.prospects import compute_cell_weights, link_prospects
from covermill.operators.quotes import filter_as_of
from covermill.operators.reshape import (
    duplicate_for_subtotals,
    create_literal_df,
    melt_measures,
    pivot_measures,
)

# Recency buckets: the report date, the six days before it, and anything older or undated.
DAY = "1. D day"
WEEK = "2. W Week"
OLDER = "3. > 1 week"
TOTAL = "Total"
_DAYS_PER_WEEK = 7

# Titles of the first and last row of each flag group.
ANY_TITLE = "At least one below conditions"
NONE_TITLE = "None above condition respected"

# Maps each report column to the expression it sums over the output of `compute_cell_weights`.
FUNNEL_MEASURES: Mapping[str, Expression] = {
    "quotes": "submitted_quotes",
    "submitted": "submitted_weight",
    "viewed": "viewed_weight",
    "leads": "lead_weight",
    "policies": "bound_quotes",
}


class ReportRow(NamedTuple):
    """A report row matching quotes with all flags in `every`, any in `some` and none in `none`."""

    title: str
    every: Sequence[str] = ()
    some: Sequence[str] = ()
    none: Sequence[str] = ()


@dataclass(frozen=True)
class FlagGroup:
    """Flags listed together in a report. If `within` is set, each also requires that flag."""

    flags: Sequence[str]
    within: str | None = None

    def __post_init__(self) -> None:
        if not self.columns():
            raise ValueError("A group needs at least one flag")

    def columns(self) -> list[str]:
        """Return the group's flag columns in report row order."""
        return [self.within, *self.flags] if self.within else list(self.flags)

    def rows(self, group_number: int) -> Iterator[ReportRow]:
        """Yield the group's report rows, with titles prefixed by `group_number`."""
        scope = (self.within,) if self.within else ()
        yield ReportRow(f"{group_number}. {ANY_TITLE}", some=scope or self.flags)
        for flag in self.columns():
            yield ReportRow(
                f"{group_number}. {flag.replace('_', ' ')}", every=(*scope, flag)
            )
        yield ReportRow(f"{group_number}. {NONE_TITLE}", none=scope or self.flags)


def build_report_rows(groups: Sequence[FlagGroup]) -> list[ReportRow]:
    """Build the rows of a flag report in display order: the total, then each group's rows."""
    return [
        ReportRow(TOTAL),
        *(row for n, group in enumerate(groups) for row in group.rows(n)),
    ]


def get_report_flags(groups: Sequence[FlagGroup]) -> list[str]:
    """Return the distinct flag columns used by a report."""
    return list(dict.fromkeys(flag for group in groups for flag in group.columns()))


def add_recency_bucket(quotes: DataFrame, as_of: date) -> DataFrame:
    """Drop quotes made after `as_of` and add a recency `bucket` based on `quote_day`."""
    as_of_df = quotes.where(F.isnull("quote_day") | (F.col("quote_day") <= as_of))
    return as_of_df.withColumn("bucket", _recency_bucket("quote_day", F.lit(as_of)))


def prepare_report_quotes(submissions: DataFrame, as_of: date) -> DataFrame:
    """Return the quotes known on `as_of`, with their funnel flags, prospect and recency bucket."""
    return add_recency_bucket(link_prospects(submissions, readable=True), as_of)


def aggregate_funnel(
    quotes: DataFrame,
    group_cols: Sequence[str],
    measures: Mapping[str, Expression] = FUNNEL_MEASURES,
    amounts: Sequence[str] = (),
    few_cells: bool = False,
) -> DataFrame:
    """Sum the measures and unweighted `amounts` per group of `prepare_report_quotes` output."""
    sums = [total(value).alias(name) for name, value in measures.items()]
    return (
        compute_cell_weights(quotes, group_cols, amounts, few_cells)
        .groupBy(*group_cols)
        .agg(*sums, *totals(amounts))
    )


def aggregate_funnel_by_axis(
    quotes: DataFrame,
    axes: Sequence[str],
    measures: Mapping[str, Expression] = FUNNEL_MEASURES,
    amounts: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the measures per axis value (cast to string), with a total per axis, in one pass.

    `amounts` lists additional columns to sum, such as the probability that a quote is pending.
    """
    cells = aggregate_funnel(quotes, axes, measures, amounts)
    sum_cols = [*measures, *amounts]
    empty_totals = create_literal_df(
        quotes.sparkSession,
        [(axis, True) for axis in axes],
        "axis string, is_total boolean",
    )
    return (
        melt_measures(cells, sum_cols, axes, "axis", "axis_value", "string")
        .withColumn("is_total", F.explode(F.lit([False, True])))
        .unionByName(empty_totals, allowMissingColumns=True)
        .groupBy("axis", _value_or_total(), "is_total")
        .agg(*totals(sum_cols))
    )


def aggregate_funnel_by_flag(
    quotes: DataFrame, axis: str, flags: Sequence[str], amounts: Sequence[str] = ()
) -> DataFrame:
    """Like `aggregate_funnel_by_axis` on one axis, with a `title` for all quotes and each flag."""
    group_exprs = {
        "axis_value": F.col(axis).cast("string"),
        "_flags": pack_flags(flags),
    }
    report_rows = [
        ReportRow(TOTAL),
        *(ReportRow(flag.replace("_", " "), (flag,)) for flag in flags),
    ]
    cells = aggregate_funnel(
        quotes.withColumns(group_exprs), list(group_exprs), amounts=amounts
    )
    return (
        _explode_report_rows(cells, report_rows, flags)
        .withColumn("is_total", F.explode(F.lit([False, True])))
        .groupBy("title", _value_or_total(), "is_total")
        .agg(*totals([*FUNNEL_MEASURES, *amounts]))
    )


def pivot_report(
    report: DataFrame, group_col: str, max_values: int = 1000
) -> DataFrame:
    """Pivot an axis report to one row per `group_col`, with a column per measure and axis value.

    Raises `SchemaError` if the axis has more than `max_values` values. Column names that would
    collide, such as those differing only in case, get a trailing underscore.
    """
    pivot_key = F.struct("is_total", "axis_value")
    values = (
        report.select(pivot_key)
        .distinct()
        .toDF("cell")
        .orderBy("cell")
        .take(max_values + 2)
    )
    if len(values) > max_values + 1:
        raise SchemaError(
            f"The axis has over {max_values} values, too many for a wide row"
        )
    if not values:
        return report.select(group_col)
    suffixes: dict[str, str] = {}
    for ((is_total, value),) in values:
        suffix = "total" if is_total else "(missing)" if value is None else value
        while suffix.lower() in map(str.lower, suffixes.values()):
            suffix += "_"
        suffixes[str(len(suffixes) + 1)] = suffix
    data_type = "array<struct<is_total:boolean,axis_value:string>>"
    position = F.array_position(
        complex_literal([row["cell"].asDict() for row in values], data_type), pivot_key
    )
    measures = report.drop(group_col, "axis_value", "is_total").columns
    indexed_df = report.withColumn("_place", position.cast("string"))
    return pivot_measures(indexed_df, [group_col], "_place", suffixes, measures)


def build_flag_funnel_report(
    quotes: DataFrame,
    groups: Sequence[FlagGroup],
    measures: Mapping[str, Expression] = FUNNEL_MEASURES,
    amounts: Sequence[str] = (),
    axis: str = "bucket",
) -> DataFrame:
    """Aggregate the measures by `channel`, report row (`title`) and `axis`, each with a total.

    A quote can match many report rows, so quotes are pre-aggregated by flag combination and only
    those few aggregates are exploded. This takes one pass regardless of the number of report rows.
    """
    flags = get_report_flags(groups)
    packed_df = quotes.withColumn("_flags", pack_flags(flags))
    group_cols = ["channel", axis, "_flags"]
    aggregated_df = aggregate_funnel(
        packed_df, group_cols, measures, amounts, few_cells=axis == "bucket"
    )
    exploded_df = _explode_report_rows(aggregated_df, build_report_rows(groups), flags)
    with_totals = duplicate_for_subtotals(
        duplicate_for_subtotals(exploded_df, "channel", "total"), axis, TOTAL
    )
    return with_totals.groupBy("channel", "title", axis).agg(
        *totals([*measures, *amounts])
    )


def funnel_history(submissions: DataFrame, report_dates: Sequence[date]) -> DataFrame:
    """Compute the funnel totals per recency bucket as of each report date, in one pass.

    Weights vary by report date but depend only on a prospect's daily counts. Days that fall in the
    oldest bucket on every date are merged, which bounds journey length by the report date range.
    Prospects with identical journeys are grouped before each journey is evaluated per date.
    """
    cutoff_day = F.lit(min(report_dates) - timedelta(days=_DAYS_PER_WEEK))
    weighted_cols = ("submitted", "viewed", "leads")
    journeys = (
        link_prospects(filter_as_of(submissions, max(report_dates)))
        .groupBy("prospect_id", F.greatest("quote_day", cutoff_day).alias("day"))
        .agg(
            F.count("*").alias("submitted"),
            F.count_if("viewed").alias("viewed"),
            F.count_if("named").alias("leads"),
            F.count_if("bound").alias("policies"),
        )
        .groupBy("prospect_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("day", *weighted_cols, "policies"))
            ).alias("journey")
        )
        .groupBy("journey")
        .agg(F.count("*").alias("prospects"))
    )
    cumulative_totals = {
        f"all_{name}": F.aggregate(
            f"journey.{name}", F.lit(0).cast("bigint"), lambda acc, x: acc + x
        )
        for name in weighted_cols
    }
    steps = (
        journeys.withColumn("report_date", F.explode(F.lit(sorted(set(report_dates)))))
        .withColumn(
            "journey", F.expr("filter(journey, step -> step.day <= report_date)")
        )
        .withColumns(cumulative_totals)
        .select("*", F.inline("journey"))
    )
    return steps.groupBy(
        "report_date", _recency_bucket("day", F.col("report_date")).alias("bucket")
    ).agg(
        total("prospects * submitted").alias("quotes"),
        *(
            total(F.col("prospects") * share(name, f"all_{name}")).alias(name)
            for name in weighted_cols
        ),
        total("prospects * policies").alias("policies"),
    )


def _explode_report_rows(
    aggregated_df: DataFrame, report_rows: Sequence[ReportRow], flags: Sequence[str]
) -> DataFrame:
    """Repeat each aggregated row once per report row that its `_flags` bitmask matches."""

    def to_bitmask(selected_flags: Sequence[str]) -> int:
        return sum(1 << bit for bit, flag in enumerate(flags) if flag in selected_flags)

    masks = complex_literal(
        [
            {
                "title": title,
                "every": to_bitmask(every),
                "some": to_bitmask(some),
                "none": to_bitmask(none),
            }
            for title, every, some, none in report_rows
        ],
        "array<struct<title:string,every:bigint,some:bigint,none:bigint>>",
    )
    return aggregated_df.select("*", F.inline(masks)).where(
        "_flags & every = every AND (some = 0 OR _flags & some != 0) AND _flags & none = 0"
    )


def _value_or_total() -> Column:
    return (
        F.when(F.col("is_total"), TOTAL)
        .otherwise(F.col("axis_value"))
        .alias("axis_value")
    )


def _recency_bucket(day_col: str, report_date: Column) -> Column:
    age_days = F.datediff(report_date, day_col)
    return (
        F.when(age_days == 0, DAY)
        .when(age_days < _DAYS_PER_WEEK, WEEK)
        .otherwise(OLDER)
    )
