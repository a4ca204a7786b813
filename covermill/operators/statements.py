"""Monthly statements per segment. `policies` has one row per policy number and the `by` columns.

Unmatched policies and those with a null in `by` are excluded; the control totals report the gap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covermill.functions.numbers import share, total, totals
from covermill.operators.joins import lookup_join
from covermill.operators.ledger import (
    EXPOSURES,
    PREMIUMS,
    compute_monthly_totals,
    add_exposure,
)
from covermill.operators.periods import Calendar, label_months
from covermill.operators.policies import SEGMENT

# Treat denominators this small as zero, since sums of doubles carry floating-point error.
_ZERO_TOLERANCE = 1e-9


def compute_reinsurer_premium(
    postings: DataFrame,
    policies: DataFrame,
    calendar: Calendar,
    closing_month: str,
    by: Sequence[str] = SEGMENT,
) -> DataFrame:
    """Aggregate premium and exposure by month and segment, up to the closing month.

    `postings` is the output of `aggregate_period_postings`. Premium earned in later months is
    reported as `unearned_premium` on the closing month's row, including that of policies bound
    later. A segment gets this row even if it has no other activity in the closing month.
    """
    month = F.col("month")
    closing_index = F.lit(calendar.index(closing_month))
    segmented = _join_segment(add_exposure(postings), policies, by)
    statement = (
        compute_monthly_totals(segmented, calendar, by, (*PREMIUMS, *EXPOSURES))
        .withColumns(
            {"later": month > closing_index, "month": F.least(month, closing_index)}
        )
        .groupBy("month", *by)
        .agg(
            *totals(PREMIUMS, "NOT later"),
            F.when(month == closing_index, total("earned_premium", "later")).alias(
                "unearned_premium"
            ),
            *totals(EXPOSURES, "NOT later"),
        )
    )
    return label_months(statement, calendar)


def reinsurer_statement(
    premium: DataFrame, claims: DataFrame, by: Sequence[str] = SEGMENT
) -> DataFrame:
    """Left join the outputs of `compute_reinsurer_premium` and `aggregate_claims_by_month`."""
    return premium.join(claims, ["accounting_period", *by], "left")


def compute_unearned_snapshot(
    postings: DataFrame,
    policies: DataFrame,
    calendar: Calendar,
    reporting_month: str,
    by: Sequence[str] = SEGMENT,
) -> DataFrame:
    """Compute the reporting month's premium and exposure per segment, as of month end.

    `postings` is the output of `aggregate_period_postings`. Stricter than
    `compute_reinsurer_premium`: only policies already bound count as unearned, and invoices without
    premium, such as fees, add no written exposure. Net written exposure excludes only rows flagged
    `is_cancellation`, since a cancellation date may have been set afterwards.
    """
    month_index = calendar.index(reporting_month)
    period_totals = postings.groupBy("policy_period_id").agg(
        total("paying_ratio", F.col("bound_month") == month_index).alias(
            "paying_total"
        ),
        F.sum("earned_ratio").alias("earned_total"),
    )
    with_exposure = lookup_join(
        postings, period_totals, ["policy_period_id"]
    ).withColumns(
        {
            "written_exposure": share("paying_ratio", "paying_total"),
            "net_written_exposure": share("net_paying_ratio", "paying_total"),
            "earned_exposure": share("earned_ratio", "earned_total"),
        }
    )
    monthly_totals = compute_monthly_totals(
        _join_segment(with_exposure, policies, by),
        calendar,
        [*by, "bound_month"],
        PREMIUMS + EXPOSURES,
    )
    is_reporting_month = F.col("month") == month_index
    is_unearned = (F.col("month") > month_index) & (F.col("bound_month") <= month_index)
    return monthly_totals.groupBy(*by).agg(
        *totals(PREMIUMS, is_reporting_month),
        total("earned_premium", is_unearned).alias("unearned_premium"),
        *totals(EXPOSURES, is_reporting_month),
    )


def compute_unearned_rollforward(
    postings: DataFrame,
    policies: DataFrame,
    calendar: Calendar,
    by: Sequence[str] = SEGMENT,
) -> DataFrame:
    """Compute monthly written, earned and unearned premium from invoice shares or postings."""
    segmented = _join_segment(postings, policies, by)
    unearned_premium = total(
        "earned_premium", "posted > month AND bound_month <= month"
    )
    rollforward = (
        compute_monthly_totals(segmented, calendar, [*by, "bound_month"], PREMIUMS)
        .withColumnRenamed("month", "posted")
        .withColumn("month", calendar.every_month())
        .groupBy("month", *by)
        .agg(
            *totals(PREMIUMS, "posted = month"),
            unearned_premium.alias("unearned_premium"),
        )
    )
    return label_months(rollforward, calendar)


def add_loss_ratios(statement: DataFrame, by: Sequence[str] = SEGMENT) -> DataFrame:
    """Add monthly and cumulative loss ratio and claim frequency to each statement row."""
    measures = ["earned_premium", "earned_exposure", "claim_count", "claim_cost"]
    filled = statement.select("accounting_period", *by, *measures).fillna(0, measures)
    # A segment has at most one row per calendar month.
    cumulative_window = Window.partitionBy(*by).orderBy("accounting_period")
    running_totals = {name: F.sum(name).over(cumulative_window) for name in measures}
    return filled.withColumns(
        {
            "loss_ratio": _safe_divide(filled["claim_cost"], filled["earned_premium"]),
            "frequency": _safe_divide(filled["claim_count"], filled["earned_exposure"]),
            "loss_ratio_to_date": _safe_divide(
                running_totals["claim_cost"], running_totals["earned_premium"]
            ),
            "frequency_to_date": _safe_divide(
                running_totals["claim_count"], running_totals["earned_exposure"]
            ),
        }
    )


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.when(F.abs(denominator) > _ZERO_TOLERANCE, numerator / denominator)


def _join_segment(df: DataFrame, policies: DataFrame, by: Sequence[str]) -> DataFrame:
    return lookup_join(
        df, policies.select("policy_number", *by).dropna(), ["policy_number"], "inner"
    )
