"""Fraud indicators that flag a claim for review by a claims handler."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covermill.functions.conditions import add_flags, any_of
from covermill.operators.claims import IS_OPEN
from covermill.operators.joins import lookup_join
from covermill.operators.ordering import add_preceding_aggregates
from covermill.operators.policies import extract_policies

# Text shown to the claims handler for each indicator, in the order it appears in `review_note`.
REVIEW_NOTES = {
    "near_start": "Close to purchase date : check Carte Grise",
    "late": " - Late Claims",
    "no_third_party": " - No identified Third Party - Cover only if Tout Risque",
    "many_quotes": " - lots of submissions - indicator of potential Fraud at UW",
}


@dataclass(frozen=True)
class FraudRules:
    """Thresholds for the four fraud indicators."""

    near_start_days: int = 5
    late_days: int = 10
    many_quotes: int = 10
    # Accident types with no third party to corroborate the claim.
    no_third_party: Sequence[str] = (
        "ACC 2 VTM SANS TIERS IDENTIFIÉ (DELIT DE FUITE)",
        "CHOC ANIMAL SAUVAGE",
    )


def watched_policies(
    submissions: DataFrame, watch_list: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return each policy number with its id, start date, maximum `watch_count` and `extra_columns`."""
    watch_counts = watch_list.groupBy("policy_id").agg(
        F.max("counts").alias("watch_count")
    )
    policies = extract_policies(
        submissions, ["policy_id", "policy_period_start", *extra_columns]
    )
    return lookup_join(policies, watch_counts, ["policy_id"])


def fraud_indicators(claims: DataFrame, rules: FraudRules = FraudRules()) -> DataFrame:
    """Add the four fraud flags and `review_note` to claims already joined to `watched_policies`."""
    days_from_start = F.datediff("loss_date", "policy_period_start")
    days_to_open = F.datediff("date_opened", "loss_date")
    flagged = add_flags(
        claims.withColumns(
            {"days_from_start": days_from_start, "days_to_open": days_to_open}
        ),
        {
            "near_start": days_from_start < rules.near_start_days,
            "late": days_to_open > rules.late_days,
            "no_third_party": F.col("accident_type").isin(*rules.no_third_party),
            "many_quotes": F.col("watch_count") > rules.many_quotes,
        },
    )
    notes = (F.when(flagged[flag], note) for flag, note in REVIEW_NOTES.items())
    return flagged.withColumn("review_note", F.concat_ws("", *notes))


def filter_claims_for_review(
    claims: DataFrame, rules: FraudRules = FraudRules()
) -> DataFrame:
    """Return the open claims that trigger at least one of the `fraud_indicators`."""
    return fraud_indicators(claims.where(IS_OPEN), rules).where(any_of(REVIEW_NOTES))


def quotes_behind_claims(
    claims: DataFrame, quotes: DataFrame, quote_columns: Sequence[str]
) -> DataFrame:
    """Join each claim to the `quote_columns` of all its policyholder's quotes, with `quote_order`.

    `claims` must have its policy's `prospect_id` and `binding_job`, and `quotes` comes from
    `link_prospects`. A claim without a policy keeps one row. Quotes are numbered once per prospect,
    in slices, so skew from many claims or bot-generated quotes doesn't force a single-task sort.
    """
    claimant_quotes = lookup_join(
        quotes, claims.select("prospect_id").distinct(), ["prospect_id"], "left_semi"
    )
    numbered_quotes = add_preceding_aggregates(
        claimant_quotes.select(
            "prospect_id", "job_number", "submission_created_at", *quote_columns
        ),
        ["prospect_id"],
        [F.asc_nulls_last("submission_created_at"), "job_number"],
        {"earlier": F.lit(1)},
    )
    # Spark splits a skewed key on either side of an inner join, but only on the left of a left join.
    matched = claims.join(numbered_quotes, "prospect_id")
    unmatched = claims.where("prospect_id IS NULL")
    return matched.unionByName(unmatched, allowMissingColumns=True).select(
        "claim_id",
        "job_number",
        *claims.drop("claim_id", "prospect_id", "binding_job").columns,
        F.expr("earlier + 1 AS quote_order"),
        F.expr("(job_number = binding_job) IS TRUE AS is_binding"),
        *quote_columns,
    )
