"""Named queries for quotes and prospects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.dates import week_number
from covermill.operators import cohorts, frequent, prospects, quotes, rules, segments
from covermill.operators.distributions import crosstab_counts
from covermill.operators.identity import assign_identity_clusters
from covermill.operators.policies import IS_BOUND
from covermill.operators.profiling import profile_columns
from covermill.operators.reshape import (
    cast_decimals_to_double,
    normalize_types,
    union_tables,
)
from covermill.plans.quotes import jobs
from covermill.schemas import HISTORY_COLUMNS
from covermill.sources.tables import read_table
from covermill.workspace import new_scratch_folder

_PUBLISHED_FLAGS = (
    "young",
    "standard",
    "no_history",
    "alcohol",
    "non_payment",
    "aggravated",
    "crm_50",
    "age_18_21",
    "under_25",
    "from_25",
    "good_score",
    "bad_score",
    "unscored_under_21",
    "unscored_21_24",
    "unscored_from_25",
    "not_yet_bought",
)
_FIRST_QUOTE_COLUMNS = (
    "account_id",
    "job_number",
    "submission_created_at",
    "period_status",
    "is_from_aggregator",
    "policy_risk_profile",
    "package_name",
)


def submission_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a fresh snapshot and return the union of its four history tables."""
    tables = jobs.snapshot_submissions(
        spark, data_dir, new_scratch_folder(spark, "snapshot")
    )
    return union_tables(
        {name: tables[name] for name in HISTORY_COLUMNS}, "history"
    ).selectExpr(
        "job_number",
        "history",
        "entry_index",
        "event_date",
        "coalesce(category, insurer_name, reason) AS detail",
        "coalesce(months_insured, months_lost) AS n_months",
        "at_fault",
        "double(amount) AS amount",
    )


def quotation_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote with its prospect, ages, vehicle and history totals."""
    return jobs.build_quotation_base(spark, data_dir, new_scratch_folder(spark, "base"))


def submission_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quick extract of all submissions, as delivered to analysts."""
    output = new_scratch_folder(spark, "extract")
    return cast_decimals_to_double(jobs.extract_submissions(spark, data_dir, output))


def account_first_quotes(
    spark: SparkSession, data_dir: str, which: str = "first"
) -> DataFrame:
    """Return one quote per account: by default the first, with the risk as originally declared."""
    numeric_columns = ["md_crm_coefficient", "total_premium_rpt"]
    submissions = read_table(
        spark, data_dir, "submissions", [*_FIRST_QUOTE_COLUMNS, *numeric_columns]
    )
    return normalize_types(
        cohorts.select_quote_per_key(submissions, which=which), numbers=numeric_columns
    )


def submission_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote's date, unrounded ages and funnel stage flags."""
    formatted = quotes.derive_ages(
        quotes.add_funnel_flags(_read_submissions(spark, data_dir))
    )
    funnel_flags = [
        "called",
        "viewed",
        "bound",
        "contract",
        "is_lead",
        "not_yet_bought",
    ]
    return formatted.select(
        "job_number", "quote_day", *quotes.AGES, "days_uninsured", *funnel_flags
    )


def risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote's reporting bands for five risk factors."""
    return quotes.risk_bands(_read_submissions(spark, data_dir)).select(
        "job_number", *quotes.RISK_BANDS
    )


def underwriting_rules(
    spark: SparkSession, data_dir: str, rulebook: rules.Rulebook = rules.Rulebook()
) -> DataFrame:
    """Flag each quote's underwriting violations, per rule and per rule family."""
    vehicles = read_table(spark, data_dir, "vehicles")
    base = quotes.quotation_base(_read_submissions(spark, data_dir), vehicles)
    return rules.underwriting_rules(base, rulebook).select(
        "job_number", *rulebook.flags()
    )


def segment_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote's profile, age and score flags, used to segment funnel reports."""
    enriched = quotes.enrich_quotes(_read_submissions(spark, data_dir))
    return segments.segment_flags(enriched).select("job_number", *_PUBLISHED_FLAGS)


def prospect_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each prospect's journey across channels in one row."""
    linked = prospects.link_prospects(_read_submissions(spark, data_dir), readable=True)
    return prospects.summarize_prospects(linked)


def prospect_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count prospects and quotes by journey type."""
    return (
        prospects.summarize_prospects(_read_linked_submissions(spark, data_dir))
        .groupBy("aggregator", "anonymous", "not_yet_bought", "named", "bound")
        .agg(F.count("*").alias("prospects"), F.sum("quotes").alias("quotes"))
    )


def approx_distinct_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct prospect counts per week and channel, with totals."""
    return prospects.estimate_prospects(_read_linked_submissions(spark, data_dir))


def prospect_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster quotes by person across vehicles and channels, using shared identifiers."""
    return assign_identity_clusters(_read_linked_submissions(spark, data_dir))


def quote_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quote count for each bound policy, for fraud review."""
    return jobs.build_watchlist(spark, data_dir, new_scratch_folder(spark, "watchlist"))


def quote_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return policies bound after earlier quotes, showing which declared risk factors improved."""
    return cast_decimals_to_double(
        prospects.detect_declaration_changes(_read_linked_submissions(spark, data_dir))
    )


def multi_policy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bound submissions of accounts that bound more than once."""
    bindings = cohorts.number_bindings(
        cohorts.find_repeat_bindings(_read_submissions(spark, data_dir))
    )
    return cast_decimals_to_double(bindings.drop("submission_created_at"))


def weekly_policy_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bound submissions by week since launch, pivoted by reinsurer segment."""
    bound = read_table(spark, data_dir, "submissions", where=IS_BOUND)
    non_null = bound.dropna(subset=["submission_created_at", "reinsurer_segment"])
    segment = F.col("reinsurer_segment")
    week = week_number(F.expr(quotes.QUOTE_DAY))
    segment_conditions = {
        f"seg_{code}": segment.startswith(f"{code}.") for code in segments.SEGMENT_CODES
    }
    return crosstab_counts(non_null, [week.alias("week_number")], segment_conditions)


def column_profile(
    spark: SparkSession, data_dir: str, table: str = "submissions", exact: bool = True
) -> DataFrame:
    """Profile each scalar column of an input table: nulls, distinct values, range and mean."""
    return profile_columns(read_table(spark, data_dir, table), exact=exact)


def frequent_values(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Return values found in at least `share` of all quotes, such as placeholders and bot input."""
    return frequent.find_frequent_values(_read_submissions(spark, data_dir), share)


def unexplained_refusals(
    spark: SparkSession, data_dir: str, rulebook: rules.Rulebook = rules.Rulebook()
) -> DataFrame:
    """Return risk feature combinations that the carrier often refuses but no rule excludes."""
    return jobs.find_missing_rules(
        spark, data_dir, new_scratch_folder(spark, "refusals"), rulebook
    )


def _read_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "submissions")


def _read_linked_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return prospects.link_prospects(_read_submissions(spark, data_dir))
