"""Account-level conversion, attributed to each account's first or last quote.

A comparison site routes all its visitors through one shared account, which skews `account_id`.
Accounts are therefore reduced with aggregates that combine map-side, never with a window function.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covermill.functions.conditions import holds
from covermill.functions.numbers import ratio
from covermill.operators.joins import lookup_join
from covermill.operators.ordering import (
    distinct_on,
    first_by,
    nulls_last,
    add_preceding_aggregates,
)
from covermill.operators.policies import IS_BOUND

QUOTE_POSITIONS = ("first", "last")

_COHORT_COUNTS = {
    "accounts": "true",
    "viewed": "viewed",
    "bound": "account_bound",
    "bound_0": "bound_0",
    "bound_3": "bound_3",
}


def select_quote_per_key(
    submissions: DataFrame, key: str = "account_id", which: str = "first"
) -> DataFrame:
    """Return the "first" or "last" quote for each non-null key, keeping all columns."""
    return distinct_on(
        submissions.dropna(subset=[key]),
        [key],
        _get_quote_sort_order(which),
        which == "last",
    )


def attribute_conversion(
    quotes: DataFrame,
    extra_columns: Sequence[str] = (),
    which: Sequence[str] = QUOTE_POSITIONS,
) -> DataFrame:
    """Return one row per account and quote position (`which`), with the quote and the binding.

    `quotes` must have the funnel flags; `extra_columns` are also taken from the selected quote.
    The binding is the account's bound submission with the earliest bind date. `bind_delay` is the
    number of days from quote to binding, and is negative if the quote came after the binding.
    """
    quote_columns = list(
        dict.fromkeys(["job_number", "quote_day", "viewed", *extra_columns])
    )
    binding = first_by(
        ["bind_date", "total_premium_rpt"],
        [*nulls_last("bind_date"), "job_number"],
        where="bound",
    )
    selected_quotes = [
        F.struct(
            F.lit(pos),
            first_by(quote_columns, _get_quote_sort_order(pos), pos == "last"),
        )
        for pos in which
    ]
    bind_delay = F.datediff("binding.bind_date", "quote.quote_day")
    return (
        quotes.where("account_id IS NOT NULL")
        .groupBy("account_id")
        .agg(F.array(*selected_quotes).alias("ends"), binding.alias("binding"))
        .select("account_id", "binding", F.inline("ends").alias("which", "quote"))
        .select(
            "account_id",
            "which",
            "quote.*",
            F.isnotnull("binding").alias("account_bound"),
            bind_delay.alias("bind_delay"),
            holds(bind_delay == 0).alias("bound_0"),
            holds(bind_delay <= 3).alias("bound_3"),
            F.col("binding.total_premium_rpt").alias("bound_premium"),
        )
    )


def compute_cohort_conversion(
    attributed: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Compute footprint and overall, same-day and three-day account conversion rates per group.

    `viewed` comes from the selected quote while the binding is account-level, so a conversion
    rate can exceed 1.
    """
    counts = [
        F.count_if(F.expr(condition)).alias(name)
        for name, condition in _COHORT_COUNTS.items()
    ]
    rates = {
        "footprint": ratio("viewed", "accounts"),
        "conversion_rate": ratio("bound", "viewed"),
        "conversion_0": ratio("bound_0", "viewed"),
        "conversion_3": ratio("bound_3", "viewed"),
    }
    return attributed.groupBy(*group_by).agg(*counts).withColumns(rates)


def compare_first_last_cohorts(attributed: DataFrame) -> DataFrame:
    """Return daily first-quote cohort metrics alongside the same day's last-quote cohort rates."""

    def pivot_metric(which: str, column: str) -> Column:
        return F.max(F.when(F.col("which") == which, F.col(column)))

    return (
        compute_cohort_conversion(
            attributed.where("quote_day IS NOT NULL"), ["quote_day", "which"]
        )
        .groupBy("quote_day")
        .agg(
            *(pivot_metric("first", name).alias(name) for name in _COHORT_COUNTS),
            pivot_metric("first", "footprint").alias("footprint_first"),
            pivot_metric("first", "conversion_rate").alias("conversion_first"),
            pivot_metric("first", "conversion_0").alias("conversion_first_0"),
            pivot_metric("first", "conversion_3").alias("conversion_first_3"),
            pivot_metric("last", "footprint").alias("footprint_last"),
            pivot_metric("last", "conversion_rate").alias("conversion_last"),
        )
        .where("accounts IS NOT NULL")
    )


def find_duplicate_rows(
    df: DataFrame, key_columns: Sequence[str], count_column: str = "copies"
) -> DataFrame:
    """Return all rows with a duplicate non-null key, adding the key's row count as `count_column`."""
    duplicate_keys = (
        df.groupBy(*key_columns)
        .agg(F.count("*").alias(count_column))
        .where(F.col(count_column) > 1)
    )
    return lookup_join(df, duplicate_keys, key_columns, "inner")


def find_repeat_bindings(submissions: DataFrame) -> DataFrame:
    """Return the bound submissions of accounts that bound more than once, with `bound_count`."""
    bound_submissions = submissions.where(IS_BOUND).select(
        "job_number",
        "account_id",
        "submission_created_at",
        "policy_number",
        "bind_date",
        "total_premium_rpt",
    )
    return find_duplicate_rows(bound_submissions, ["account_id"], "bound_count")


def number_bindings(bindings: DataFrame) -> DataFrame:
    """Add `bound_order`, a 1-based row number per account, ordered by quote time."""
    sort_order = [F.asc_nulls_last("submission_created_at"), "job_number"]
    numbered = add_preceding_aggregates(
        bindings, ["account_id"], sort_order, {"bound_order": F.lit(1)}
    )
    return numbered.withColumn("bound_order", F.col("bound_order") + 1)


def _get_quote_sort_order(which: str) -> list[Column]:
    """Return sort keys that always prefer dated quotes and break ties by lowest job number."""
    if which == "first":
        return [*nulls_last("submission_created_at"), F.col("job_number")]
    if which == "last":
        return [F.col("submission_created_at"), F.bitwise_not("job_number")]
    raise ValueError(f"Unknown end {which!r}: use 'first' or 'last'")
