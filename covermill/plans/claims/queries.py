"""Named claims queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.operators import claims
from covermill.operators.distributions import histogram
from covermill.operators.fraud import FraudRules
from covermill.operators.joins import lookup_join
from covermill.operators.ordering import top_n_rows
from covermill.operators.periods import Calendar
from covermill.operators.policies import SEGMENT, extract_policies
from covermill.operators.reshape import cast_decimals_to_double
from covermill.plans.claims import jobs
from covermill.plans.defaults import CALENDAR, RUN_DATE
from covermill.sources.tables import read_table
from covermill.workspace import materialize, new_scratch_folder


def claim_fraud_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open claims that trigger a fraud indicator, each with a note for its handler."""
    flagged_claims = jobs.review_claims(
        spark, data_dir, new_scratch_folder(spark, "fraud")
    )
    return flagged_claims.drop(*jobs.HANDLER_CONTEXT)


def claim_investigation_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each suspect or bodily-injury claim with its policy and the holder's quote history."""
    output = new_scratch_folder(spark, "investigation")
    return cast_decimals_to_double(jobs.prepare_investigations(spark, data_dir, output))


def claims_with_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every claim with its policy's ID, segment and dates, or nulls if no policy matches."""
    policy_columns = ["policy_id", *SEGMENT, "policy_period_start", "vh_purchase_date"]
    policies = extract_policies(
        read_table(spark, data_dir, "submissions"), policy_columns
    )
    joined = claims.join_claims_to_policies(
        read_table(spark, data_dir, "claims"), policies
    )
    return cast_decimals_to_double(
        joined.select(
            "claim_id",
            "policy_name",
            "total_cost",
            "loss_date",
            "matched",
            *policy_columns,
        )
    )


def claims_by_month(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Aggregate total, closed, bodily-injury and windscreen claims by loss month and segment."""
    policies = extract_policies(read_table(spark, data_dir, "submissions"), SEGMENT)
    joined = claims.join_claims_to_policies(
        read_table(spark, data_dir, "claims"), policies
    )
    return claims.aggregate_claims_by_month(joined, calendar)


def claim_reporting_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claim count and cost by loss month and reporting lag in months."""
    return cast_decimals_to_double(
        claims.build_reporting_triangle(read_table(spark, data_dir, "claims"))
    )


def unreported_claims(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Estimate the number of incurred but not reported (IBNR) claims per loss month."""
    return claims.unreported_claims(read_table(spark, data_dir, "claims"), as_of)


def late_claims_histogram(
    spark: SparkSession,
    data_dir: str,
    bins: int = 30,
    late_days: int = FraudRules.late_days,
) -> DataFrame:
    """Return a 2D histogram of loss date by opening date. Late claims fall off the diagonal."""
    loss_date = F.expr(claims.LOSS_DATE)
    axes = {
        "loss_bin": F.unix_date(loss_date),
        "opened_bin": F.unix_date("date_opened"),
    }
    count_conditions = {
        "claim_count": "true",
        "late_count": F.datediff("date_opened", loss_date) > late_days,
    }
    bin_counts = histogram(
        read_table(spark, data_dir, "claims"), axes, bins, count_conditions
    )
    return bin_counts.select(*axes, *count_conditions)


def largest_injury_claims(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    """Return the top `n` bodily-injury claims by cost, each with its policy's segment."""
    claim_columns = ["policy_name", "nature", "total_cost", "reserved"]
    injury_claims = read_table(
        spark, data_dir, "claims", ["claim_id", *claim_columns], claims.HAS_KNOWN_INJURY
    )
    top_claims = materialize(
        top_n_rows(
            injury_claims, [F.desc_nulls_last("total_cost"), "claim_id"], n, "place"
        )
    )
    # Semi-join first so that only the top claims' submissions are aggregated into policies.
    matched_submissions = read_table(spark, data_dir, "submissions").join(
        top_claims, F.col("policy_number") == F.col("policy_name"), "left_semi"
    )
    joined = lookup_join(
        top_claims,
        extract_policies(matched_submissions, SEGMENT),
        {"policy_name": "policy_number"},
    )
    return cast_decimals_to_double(
        joined.select("claim_id", "place", *claim_columns, *SEGMENT)
    )
