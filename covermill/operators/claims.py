"""Join claims to policies, aggregate them by accounting month and measure reporting delays."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from covermill.functions.columns import alias_expressions
from covermill.functions.conditions import holds
from covermill.functions.dates import month_label, month_ordinal
from covermill.functions.numbers import ratio, total, totals
from covermill.operators.joins import lookup_join
from covermill.operators.periods import Calendar, label_months
from covermill.operators.policies import SEGMENT
from covermill.operators.reshape import cast_decimals_to_double
from covermill.workspace import materialize

LOSS_DATE = "coalesce(claim_date, date_opened)"

# Claim categories, using the claims system's codes. Accounting conservatively treats a claim as
# bodily injury unless it is known to be material damage only.
IS_OPEN = "status = 'OUVERT'"
HAS_KNOWN_INJURY = "nature IN ('CORPOREL', 'MAT/CORP')"
ACCOUNTED_KINDS = {
    "claim": "true",
    "closed": "phase = 'CLOTURE'",
    "injury": "nature IS DISTINCT FROM 'MATÉRIEL'",
    "glass": "accident_type IN ('BRIS DE GLACE REMPLACÉ', 'BRIS DE GLACE RÉPARÉ')",
}
_KINDS_WITH_RESERVE = ("claim", "injury")


def join_claims_to_policies(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Left join claims to policies, adding `loss_date` and a `matched` flag."""
    flagged_policies = policies.withColumn("matched", F.lit(True))
    joined = lookup_join(claims, flagged_policies, {"policy_name": "policy_number"})
    return joined.withColumns(
        {"loss_date": F.expr(LOSS_DATE), "matched": holds("matched")}
    )


def aggregate_claim_totals(
    claims: DataFrame, calendar: Calendar, by: Sequence[str] = SEGMENT
) -> DataFrame:
    """Aggregate claim count, cost and reserve per `loss_month` and segment.

    `claims` comes from `join_claims_to_policies`. No claims are filtered out, so reconciliation
    checks can reuse this small aggregate.
    """
    measures = {}
    for category, condition in ACCOUNTED_KINDS.items():
        measures[f"{category}_count"] = F.count_if(F.expr(condition))
        measures[f"{category}_cost"] = total("total_cost", condition)
        if category in _KINDS_WITH_RESERVE:
            measures[f"{category}_reserve"] = total("reserved", condition)
    loss_month = calendar.month_of("loss_date").alias("loss_month")
    return claims.groupBy(loss_month, *by).agg(*alias_expressions(measures))


def fill_missing_months(
    claim_totals: DataFrame, calendar: Calendar, by: Sequence[str] = SEGMENT
) -> DataFrame:
    """Expand `aggregate_claim_totals` output to every calendar month per segment with claims."""
    measures = claim_totals.drop("loss_month", *by).columns
    dense_totals = (
        cast_decimals_to_double(claim_totals.dropna(subset=list(by)))
        .withColumn("month", calendar.every_month())
        .groupBy("month", *by)
        .agg(*totals(measures, "loss_month = month"))
    )
    return label_months(dense_totals, calendar)


def aggregate_claims_by_month(
    claims: DataFrame, calendar: Calendar, by: Sequence[str] = SEGMENT
) -> DataFrame:
    """Aggregate claim count, cost and reserve per loss month and segment.

    `claims` comes from `join_claims_to_policies`. Each segment with at least one claim gets a row
    for every calendar month, zero-filled for months without claims.
    """
    return fill_missing_months(
        aggregate_claim_totals(claims, calendar, by), calendar, by
    )


def build_reporting_triangle(claims: DataFrame) -> DataFrame:
    """Aggregate claims by loss month and reporting delay (calendar months until opened)."""
    loss_date = F.expr(LOSS_DATE)
    delay = F.greatest(
        month_ordinal("date_opened") - month_ordinal(loss_date), F.lit(0)
    )
    incremental_triangle = (
        claims.where("date_opened IS NOT NULL")
        .groupBy(
            month_label(loss_date).alias("loss_month"), delay.alias("delay_months")
        )
        .agg(F.count("*").alias("claim_count"), total("total_cost").alias("claim_cost"))
    )
    # Each window partition has one row per delay, regardless of claim volume.
    loss_month_window = Window.partitionBy("loss_month")
    cumulative_window = loss_month_window.orderBy("delay_months")
    count_to_date = F.sum("claim_count").over(cumulative_window)
    return incremental_triangle.withColumns(
        {
            "count_to_date": count_to_date,
            "cost_to_date": F.sum("claim_cost").over(cumulative_window),
            "reported_share": count_to_date
            / F.sum("claim_count").over(loss_month_window),
        }
    )


def unreported_claims(claims: DataFrame, as_of: date) -> DataFrame:
    """Estimate incurred but not reported (IBNR) claim counts per loss month at `as_of`.

    Uses the chain-ladder method, with age-to-age factors pooled across older loss months. `as_of`
    should be a month end, otherwise the latest month is underestimated.
    """
    loss_date = F.expr(LOSS_DATE)
    valuation_date = F.lit(as_of)
    reported_claims = claims.where(
        (F.col("date_opened") <= valuation_date) & (loss_date <= valuation_date)
    )
    age = month_ordinal(valuation_date) - month_ordinal(
        F.to_date("loss_month", "yyyy-MM")
    )
    triangle = materialize(
        build_reporting_triangle(reported_claims).withColumn("age_months", age)
    )

    # Repeat each triangle cell for every development period its loss month has reached.
    exploded_triangle = triangle.withColumn(
        "step", F.expr("explode(sequence(0, age_months))")
    )
    age_to_age_factor = ratio(
        total("claim_count", "step < age_months AND delay_months <= step + 1"),
        total("claim_count", "step < age_months AND delay_months <= step"),
    )
    # The unpartitioned window processes only one row per development period.
    development_factors = (
        exploded_triangle.groupBy("step")
        .agg(F.coalesce(age_to_age_factor, F.lit(1.0)).alias("growth"))
        .select(
            "step",
            F.product("growth").over(Window.orderBy(F.desc("step"))).alias("factor"),
        )
    )
    monthly_counts = triangle.groupBy("loss_month", "age_months").agg(
        F.sum("claim_count").alias("seen")
    )
    return lookup_join(
        monthly_counts, development_factors, {"age_months": "step"}
    ).selectExpr(
        "loss_month",
        "age_months",
        "seen AS reported_claims",
        "factor AS development_factor",
        "seen * factor AS ultimate_claims",
        "seen * (factor - 1) AS unreported_claims",
    )
