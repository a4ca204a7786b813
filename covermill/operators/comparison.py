"""Two-day funnel comparison by channel and risk category. Prospects are not deduplicated.

Columns ending in 1 describe the first day and those ending in 2 the second. Percentages are
rounded to integers and are null where the denominator is zero.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covermill.functions.columns import alias_expressions
from covermill.functions.numbers import totals, rounded_percent
from covermill.operators.funnel import TOTAL
from covermill.operators.quotes import (
    RISK_BANDS,
    filter_created_on,
    add_funnel_flags,
    risk_bands,
)
from covermill.operators.reshape import (
    duplicate_for_subtotals,
    create_literal_df,
    melt_measures,
)

# Maps each dimension to the categories that appear in the output even when they have no rows.
DIMENSIONS: Mapping[str, Sequence[str]] = {
    "policy_risk_profile": (),
    **{name: tuple(bands.values()) for name, (_, bands) in RISK_BANDS.items()},
}

_CHANNELS = ("organic", "campaign", "total")
_KEY_COLUMNS = ("channel", "dimension", "category", "is_total")
_FUNNEL_STAGES = {"quote": "true", "viewed": "viewed", "contract": "contract"}
_DAYS = (1, 2)


def compute_two_day_counts(
    submissions: DataFrame,
    days: tuple[date, date],
    campaign: str,
    dimensions: Mapping[str, Sequence[str]] = DIMENSIONS,
) -> DataFrame:
    """Count quotes, price views and contracts on both days, for all channels and dimensions.

    The channels are "organic", one comparison-site "campaign", and "total". Each dimension has a
    total row over its non-null categories. `position` is the display order within a dimension.
    """
    count_exprs = {
        f"{stage}_{day_number}": F.count_if(
            F.expr(condition) & (F.col("quote_day") == day)
        )
        for stage, condition in _FUNNEL_STAGES.items()
        for day_number, day in zip(_DAYS, days, strict=True)
    }
    is_aggregator = F.col("is_from_aggregator")
    in_campaign = is_aggregator & (F.col("utm_campaign") == campaign)
    quotes = risk_bands(
        add_funnel_flags(filter_created_on(submissions, *days))
    ).withColumn(
        "channel", F.when(~is_aggregator, "organic").when(in_campaign, "campaign")
    )
    id_columns = ["channel", "quote_day", "viewed", "contract"]
    category_counts = (
        melt_measures(quotes, id_columns, dimensions, "dimension", "category", "string")
        .where("category IS NOT NULL")
        .groupBy("channel", "dimension", "category")
        .agg(*alias_expressions(count_exprs))
    )
    return (
        duplicate_for_subtotals(category_counts, "channel", "total")
        .where("channel IS NOT NULL")
        .withColumn("is_total", F.explode(F.lit([False, True])))
        .withColumn(
            "category", F.when(F.col("is_total"), TOTAL).otherwise(F.col("category"))
        )
        .unionByName(
            _build_dimension_grid(submissions.sparkSession, dimensions),
            allowMissingColumns=True,
        )
        .groupBy(*_KEY_COLUMNS)
        .agg(F.max("position").alias("position"), *totals(count_exprs))
    )


def footprint_conversion(counts: DataFrame) -> DataFrame:
    """Derive quote volume, footprint and conversion from `compute_two_day_counts` output.

    Footprint is the share of quotes shown a price; conversion is contracts per price shown.
    """
    return counts.select(
        *_KEY_COLUMNS,
        "position",
        *(F.col(f"quote_{n}").alias(f"quotes_{n}") for n in _DAYS),
        *(
            rounded_percent(f"viewed_{n}", f"quote_{n}").alias(f"footprint_{n}")
            for n in _DAYS
        ),
        *(
            rounded_percent(f"contract_{n}", f"viewed_{n}").alias(f"conversion_{n}")
            for n in _DAYS
        ),
    )


def mix_distribution(counts: DataFrame) -> DataFrame:
    """Derive each category's share of each funnel stage from `compute_two_day_counts` output."""
    # Each window partition has only one row per category, and its maximum is the total row.
    dimension_window = Window.partitionBy("channel", "dimension")
    count_columns = {
        f"{stage}_share_{n}": f"{stage}_{n}" for stage in _FUNNEL_STAGES for n in _DAYS
    }
    total_share = F.when(F.col("is_total"), 100)
    shares = {
        name: total_share.otherwise(
            rounded_percent(column, F.max(column).over(dimension_window))
        )
        for name, column in count_columns.items()
    }
    return counts.select(*_KEY_COLUMNS, "position", *alias_expressions(shares))


def _build_dimension_grid(
    spark: SparkSession, dimensions: Mapping[str, Sequence[str]]
) -> DataFrame:
    rows = [
        (channel, dimension, category, position == len(categories), position)
        for channel in _CHANNELS
        for dimension, categories in dimensions.items()
        for position, category in enumerate([*categories, TOTAL])
    ]
    schema = "channel string, dimension string, category string, is_total boolean, position int"
    return create_literal_df(spark, rows, schema)
