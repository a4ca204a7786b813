"""Jobs that review open claims for fraud and prepare investigation files for claim handlers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.conditions import any_of
from covermill.operators.claims import (
    HAS_KNOWN_INJURY,
    IS_OPEN,
    join_claims_to_policies,
)
from covermill.operators.controls import control_totals, require_unchanged
from covermill.operators.fraud import (
    REVIEW_NOTES,
    FraudRules,
    filter_claims_for_review,
    fraud_indicators,
    quotes_behind_claims,
    watched_policies,
)
from covermill.operators.prospects import link_prospects
from covermill.schemas import PRICING_WATCH
from covermill.sources.delimited import read_delimited
from covermill.sources.stored import (
    StoredTable,
    write_report_set,
    write_table_and_report,
)
from covermill.sources.tables import read_table
from covermill.workspace import materialize, stage

# Context columns shown to claim handlers alongside the fraud indicators.
HANDLER_CONTEXT = (
    "date_opened",
    "reinsurer_segment",
    "policy_period_start",
    "vh_purchase_date",
)

_POLICY_COLUMNS = ("reinsurer_segment", "vh_purchase_date")
_QUOTE_COLUMNS = (
    "quote_day",
    "period_status",
    "md_crm_coefficient",
    "vh_annual_km",
    "total_premium_rpt",
)
_CLAIM_COLUMNS = (
    "claim_id",
    "policy_name",
    "claim_date",
    "date_opened",
    "total_cost",
    "status",
    "accident_type",
)
_CONTROL_TOTALS = {"claims": "count(*)", "cost": "sum(total_cost)"}


def review_claims(
    spark: SparkSession,
    data_dir: str,
    output: str,
    watch_list: str | None = None,
    rules: FraudRules = FraudRules(),
) -> DataFrame:
    """Publish open claims that trigger a fraud indicator, each with a note for its handler.

    `watch_list` overrides the manually maintained table with a CSV or `build_watchlist` output.
    The job fails if the policy join changes the claim count or total cost.
    """
    claims = read_table(spark, data_dir, "claims", _CLAIM_COLUMNS)
    if watch_list:
        paths = StoredTable(spark, watch_list).paths() or [watch_list]
        watch_list_df = read_delimited(spark, paths, PRICING_WATCH)
    else:
        watch_list_df = read_table(spark, data_dir, "pricing_watch")
    submissions = read_table(spark, data_dir, "submissions")
    policies = watched_policies(submissions, watch_list_df, _POLICY_COLUMNS)
    joined = materialize(join_claims_to_policies(claims, policies))
    totals = control_totals({"claims": claims, "with_policy": joined}, _CONTROL_TOTALS)
    require_unchanged(totals, _CONTROL_TOTALS)
    flagged_claims = filter_claims_for_review(joined, rules).select(
        "claim_id",
        "policy_name",
        "policy_id",
        "loss_date",
        "days_from_start",
        "days_to_open",
        "watch_count",
        *REVIEW_NOTES,
        "review_note",
        *HANDLER_CONTEXT,
    )
    return write_report_set(flagged_claims, f"{output}/fraud_review")


def prepare_investigations(
    spark: SparkSession, data_dir: str, output: str, rules: FraudRules = FraudRules()
) -> DataFrame:
    """Publish suspect claims and bodily-injury claims, with their policyholders' quote history.

    Only claims flagged by `review_claims` have a review note. Returns the quote history.
    """
    quotes = link_prospects(read_table(spark, data_dir, "submissions"), readable=True)
    policies = watched_policies(
        quotes.withColumn("binding_job", F.col("job_number")),
        read_table(spark, data_dir, "pricing_watch"),
        [*_POLICY_COLUMNS, "prospect_id", "binding_job"],
    )
    is_suspect = F.expr(IS_OPEN) & any_of(REVIEW_NOTES)
    claims_to_investigate = stage(
        join_claims_to_policies(read_table(spark, data_dir, "claims"), policies)
        .transform(fraud_indicators, rules)
        .where(is_suspect | F.expr(HAS_KNOWN_INJURY))
        .select(
            "claim_id",
            "policy_name",
            F.when(is_suspect, F.col("review_note")).alias("review_note"),
            "loss_date",
            *HANDLER_CONTEXT,
            "prospect_id",
            "binding_job",
        )
    )
    write_report_set(
        claims_to_investigate.drop("prospect_id"), f"{output}/claims_to_investigate"
    )
    quote_history = quotes_behind_claims(claims_to_investigate, quotes, _QUOTE_COLUMNS)
    return write_table_and_report(quote_history, output, "quotes_behind_claims")
