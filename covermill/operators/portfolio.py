"""Year-to-date portfolio results: premium, exposure and claims by policy and segment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covermill.functions.conditions import first_match
from covermill.functions.numbers import totals
from covermill.operators.claims import LOSS_DATE
from covermill.operators.joins import lookup_join
from covermill.operators.ledger import PREMIUMS, allocate_by_month, add_exposure
from covermill.operators.periods import Calendar
from covermill.operators.reshape import create_literal_df

RESULT_MEASURES = (
    *PREMIUMS,
    "unearned_premium",
    "earned_exposure",
    "claim_count",
    "claim_cost",
)


def policy_results(
    postings: DataFrame, claims: DataFrame, calendar: Calendar, closing_month: str
) -> DataFrame:
    """Compute year-to-date `RESULT_MEASURES` per policy, from January through `closing_month`.

    `unearned_premium` is the premium earned in later months. A policy number is included if it has
    a year-to-date claim or appears anywhere in the ledger. `postings`, the output of
    `aggregate_period_postings`, is read twice.
    """
    ytd_end = calendar.index(closing_month)
    ytd_start = ytd_end - int(closing_month.partition("-")[2]) + 1
    is_ytd = F.col("month").between(ytd_start, ytd_end)
    is_future = F.col("month") > ytd_end
    measures = [*PREMIUMS, "earned_exposure"]
    premiums = allocate_by_month(add_exposure(postings), calendar, measures).select(
        "policy_number",
        *(F.when(is_ytd, F.col(name)).alias(name) for name in measures),
        F.when(is_future, F.col("earned_premium")).alias("unearned_premium"),
    )
    losses = (
        claims.withColumn("month", calendar.month_of(F.expr(LOSS_DATE)))
        .where(is_ytd)
        .selectExpr(
            "policy_name AS policy_number",
            "1 AS claim_count",
            "total_cost AS claim_cost",
        )
    )
    movements = premiums.unionByName(losses, allowMissingColumns=True)
    return movements.groupBy("policy_number").agg(*totals(RESULT_MEASURES))


def aggregate_segment_results(
    results: DataFrame, policies: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Sum `policy_results` by policy columns. `dropped` gives the reason a row has no segment."""
    policy_lookup = policies.select("policy_number", *by, F.lit(True).alias("known"))
    drop_reasons = [("known IS NULL", "unknown policy")]
    drop_reasons += [(F.isnull(name), f"no {name}") for name in by]
    return (
        lookup_join(results, policy_lookup, ["policy_number"])
        .groupBy(*by, first_match(drop_reasons).alias("dropped"))
        .agg(*totals(RESULT_MEASURES))
    )


def add_subtotals(segments: DataFrame, by: Sequence[str]) -> DataFrame:
    """Roll up the output of `aggregate_segment_results` and add loss ratios.

    Dropped rows are excluded. Subtotals and the grand total have nulls in the rolled-up columns.
    """
    default_total = create_literal_df(
        segments.sparkSession, [(0,)], "claim_count bigint"
    )
    return (
        segments.where("dropped IS NULL")
        .rollup(*by)
        .agg(*totals(RESULT_MEASURES))
        .unionByName(default_total, allowMissingColumns=True)
        .groupBy(*by)
        .agg(*totals(RESULT_MEASURES))
        .withColumn("loss_ratio", loss_ratio())
    )


def loss_ratio() -> Column:
    """Return claim cost / earned premium, or null if refunds leave only a rounding residual."""
    return F.when(
        F.abs("earned_premium") > 1e-6, F.col("claim_cost") / F.col("earned_premium")
    )
