"""Named queries for funnel analysis."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from covermill.functions.dates import week_number
from covermill.operators import cohorts, funnel, quotes, rules
from covermill.operators.prospects import add_dedup_weights
from covermill.operators.reshape import cast_decimals_to_double
from covermill.plans.defaults import CAMPAIGN, CLOSING_MONTH, REPORT_DATE
from covermill.plans.funnel import jobs
from covermill.sources.tables import read_table
from covermill.workspace import new_scratch_folder

_WEEK = timedelta(days=7)
_WATCHED_FLAGS = (
    "alcohol",
    "non_payment",
    "many_claims",
    "excluded_vehicle",
    "short_history",
)

# Example of a stricter rulebook that excludes drivers licensed for less than a year.
_TRIAL_RULEBOOK = rules.Rulebook(
    driver={"new_licence": "licence_years < 1"},
    order=(*rules.WATERFALL[:2], "new_licence", *rules.WATERFALL[2:]),
)


def daily_funnel_report(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the funnel by channel, profile and exclusion, with estimated pending conversions."""
    return jobs.daily_funnel(
        spark, data_dir, new_scratch_folder(spark, "funnel"), report_date
    )


def detailed_funnel_report(
    spark: SparkSession, data_dir: str, report_date: date = date(2023, 6, 22)
) -> DataFrame:
    """Return the funnel by profile and underwriting rule, counting referrals as leads."""
    return jobs.detailed_funnel(
        spark, data_dir, new_scratch_folder(spark, "funnel"), report_date
    )


def decline_reason_report(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the funnel by decline reason (why no price was shown)."""
    return jobs.decline_reasons(
        spark, data_dir, new_scratch_folder(spark, "funnel"), report_date
    )


def called_funnel_report(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the funnel of quotes reaching the carrier, by purchase process and insurance history."""
    return jobs.called_funnel(
        spark, data_dir, new_scratch_folder(spark, "funnel"), report_date
    )


def daily_funnel_backfill(
    spark: SparkSession,
    data_dir: str,
    first_date: date = date(2023, 6, 1),
    last_date: date = date(2023, 6, 30),
) -> DataFrame:
    """Return funnel totals as of each date in a range."""
    output = new_scratch_folder(spark, "backfill")
    return jobs.backfill_funnel(spark, data_dir, output, first_date, last_date)


def footprint_conversion_report(
    spark: SparkSession,
    data_dir: str,
    day: date = REPORT_DATE,
    campaign: str = CAMPAIGN,
) -> DataFrame:
    """Return volume, footprint and conversion by risk category for `day` and a week earlier."""
    output = new_scratch_folder(spark, "footprint")
    return jobs.compare_footprint(spark, data_dir, output, day, day - _WEEK, campaign)


def mix_distribution_report(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2023, 6, 16),
    campaign: str = CAMPAIGN,
) -> DataFrame:
    """Return each risk category's share of each funnel stage for `day` and a week earlier."""
    output = new_scratch_folder(spark, "mix")
    return jobs.compare_mix(spark, data_dir, output, day, day - _WEEK, campaign)


def production_conversion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return footprint and conversion for daily account cohorts, by first and last quote."""
    return jobs.production_report(
        spark, data_dir, new_scratch_folder(spark, "production")
    )


def conversion_by_vehicle_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account footprint and conversion by the vehicle age on the first quote."""
    output = new_scratch_folder(spark, "conversion")
    return jobs.conversion_by_factor(spark, data_dir, output, "vehicle_age")


def conversion_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each account's conversion once to its first quote and once to its last."""
    submissions = read_table(spark, data_dir, "submissions")
    return cast_decimals_to_double(
        cohorts.attribute_conversion(quotes.add_funnel_flags(submissions))
    )


def prospect_weights(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return each quote's recency bucket and prospect deduplication weight per funnel stage."""
    report_quotes = funnel.prepare_report_quotes(
        read_table(spark, data_dir, "submissions"), report_date
    )
    weight_cols = ["submitted_weight", "viewed_weight", "lead_weight", "bound_weight"]
    return add_dedup_weights(report_quotes).select(
        "job_number", "prospect_id", "bucket", *weight_cols, "bound"
    )


def funnel_by_axis(
    spark: SparkSession,
    data_dir: str,
    axes: Sequence[str] = ("week_number", "md_code_departement", "utm_campaign"),
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Return the deduplicated funnel by week or any categorical submission column, with totals."""
    report_quotes = funnel.prepare_report_quotes(
        read_table(spark, data_dir, "submissions"), report_date
    )
    return funnel.aggregate_funnel_by_axis(
        report_quotes.withColumn("week_number", week_number("quote_day")), axes
    )


def stored_copy_reporting(
    spark: SparkSession,
    data_dir: str,
    axis: str = "reinsurer_segment",
    flags: Sequence[str] = _WATCHED_FLAGS,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Return all six funnel measures by flag and axis value, from a newly stored copy."""
    output = new_scratch_folder(spark, "copy-report")
    return jobs.report_from_copy(spark, data_dir, output, report_date, axis, flags)


def rulebook_backtest(
    spark: SparkSession,
    data_dir: str,
    rulebook: rules.Rulebook = _TRIAL_RULEBOOK,
    closing_month: str = CLOSING_MONTH,
) -> DataFrame:
    """Backtest a rulebook on the full portfolio, returning exclusions by step and profile."""
    output = new_scratch_folder(spark, "backtest")
    return cast_decimals_to_double(
        jobs.backtest_rulebook(spark, data_dir, output, closing_month, rulebook)
    )


def rule_waterfall(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2023, 6, 18),
    rulebook: rules.Rulebook = rules.Rulebook(),
) -> DataFrame:
    """Return the rule-by-rule exclusion waterfall per profile for `day` and a week earlier."""
    flagged_quotes = rules.underwriting_rules(
        _read_quotation_base(spark, data_dir), rulebook
    )
    return rules.compute_rule_waterfall(
        flagged_quotes, [day, day - _WEEK], rulebook.steps()
    )


def rule_audit(
    spark: SparkSession, data_dir: str, rulebook: rules.Rulebook = rules.Rulebook()
) -> DataFrame:
    """Check whether the carrier declines the quotes that violate each rule in the rulebook."""
    return rules.audit_rules(_read_quotation_base(spark, data_dir), rulebook)


def _read_quotation_base(spark: SparkSession, data_dir: str) -> DataFrame:
    vehicles = read_table(spark, data_dir, "vehicles")
    return quotes.quotation_base(read_table(spark, data_dir, "submissions"), vehicles)
