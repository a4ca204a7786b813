"""Daily report jobs. Output is written per date, so a rerun overwrites only that date."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.errors import ControlError
from covermill.functions.conditions import recode
from covermill.operators import cohorts, comparison, funnel, lag, quotes
from covermill.operators.controls import control_totals, require_unchanged
from covermill.operators.periods import Calendar
from covermill.operators.prospects import JOURNEY_FLAGS, link_prospects
from covermill.operators.reshape import create_literal_df, pivot_measures
from covermill.operators.rules import Rulebook, backtest_rules, underwriting_rules
from covermill.operators.segments import segment_flags
from covermill.plans.accounting.jobs import read_policy_results
from covermill.plans.funnel import layouts
from covermill.plans.quotes.jobs import QUOTE_COUNT_AGGREGATES, build_reporting_base
from covermill.plans.reporting import publish_summary
from covermill.schemas import require_columns
from covermill.sources.stored import StoredTable, write_report_set
from covermill.sources.tables import read_table
from covermill.workspace import materialize, stage

_BUCKET_SUFFIXES = {
    funnel.DAY: "day",
    funnel.WEEK: "week",
    funnel.OLDER: "older",
    funnel.TOTAL: "total",
}


def daily_funnel(
    spark: SparkSession,
    data_dir: str,
    output: str,
    report_date: date,
    rulebook: Rulebook = Rulebook(),
) -> DataFrame:
    """Publish the funnel by channel, profile and exclusion, with estimated pending conversions."""
    return publish_funnel_report(
        spark, data_dir, output, report_date, layouts.DAILY, rulebook
    )


def detailed_funnel(
    spark: SparkSession,
    data_dir: str,
    output: str,
    report_date: date,
    groups: Sequence[funnel.FlagGroup] = layouts.DETAILED.groups,
    rulebook: Rulebook = Rulebook(),
) -> DataFrame:
    """Publish the funnel for each channel by profile and rule, or by the given flag groups."""
    layout = replace(layouts.DETAILED, groups=groups)
    return publish_funnel_report(spark, data_dir, output, report_date, layout, rulebook)


def decline_reasons(
    spark: SparkSession,
    data_dir: str,
    output: str,
    report_date: date,
    rulebook: Rulebook = Rulebook(),
) -> DataFrame:
    """Publish the funnel by decline reason (why no price was shown)."""
    return publish_funnel_report(
        spark, data_dir, output, report_date, layouts.DECLINE_REASONS, rulebook
    )


def called_funnel(
    spark: SparkSession,
    data_dir: str,
    output: str,
    report_date: date,
    rulebook: Rulebook = Rulebook(),
) -> DataFrame:
    """Publish the funnel of quotes that reached the carrier, by purchase process and history."""
    return publish_funnel_report(
        spark, data_dir, output, report_date, layouts.CALLED, rulebook
    )


def publish_funnel_report(
    spark: SparkSession,
    data_dir: str,
    output: str,
    report_date: date,
    layout: layouts.FunnelLayout,
    rulebook: Rulebook = Rulebook(),
) -> DataFrame:
    """Publish the funnel report for `layout`, pivoted by bucket, and return it in long format.

    The job fails if a bound quote is dropped or duplicated between the source and the report.
    Control totals, including the count of quotes after the report date, and the lag model
    coefficients are published alongside the report. The source is scanned once for control totals
    and once for enrichment; downstream steps read only the enriched columns they need.
    """
    submissions = read_table(spark, data_dir, "submissions")
    flag_cols = [
        "called",
        "viewed",
        *JOURNEY_FLAGS,
        *funnel.get_report_flags(layout.groups),
    ]
    enriched_quotes = stage(
        quotes.quotation_base(submissions, read_table(spark, data_dir, "vehicles"))
        .transform(segment_flags)
        .transform(underwriting_rules, rulebook)
        .transform(link_prospects, readable=True)
        .select(
            "prospect_id",
            "person_id",
            "quote_day",
            "channel",
            *dict.fromkeys(flag_cols),
        )
    )
    stages = {
        "submissions": quotes.add_funnel_flags(submissions),
        "enriched": enriched_quotes,
    }
    controls = _count_quotes(stages, report_date)
    counts_by_stage = require_unchanged(controls, QUOTE_COUNT_AGGREGATES)

    report_quotes = funnel.add_recency_bucket(enriched_quotes, report_date)
    amount_cols = []
    if layout.with_pending:
        model_path = f"{output}/{layout.name}_lag_model/{report_date}"
        report_quotes = _add_pending_probability(report_quotes, report_date, model_path)
        amount_cols = ["pending"]
    report = materialize(
        funnel.build_flag_funnel_report(
            report_quotes, layout.groups, layout.measures, amount_cols
        )
    )
    if "policies" in layout.measures:
        source_counts = counts_by_stage["submissions"]
        _validate_bound_count(
            report, source_counts["bound_quotes"] - source_counts["later_bound"]
        )
    control_summary = create_literal_df(
        spark, counts_by_stage.values(), controls.schema.toDDL()
    ).coalesce(1)
    publish_summary(control_summary, f"{output}/{layout.name}_controls/{report_date}")
    if not layout.per_channel:
        report = report.where("channel = 'total'").drop("channel")
    _publish_pivoted_report(report, layout, f"{output}/{layout.name}/{report_date}")
    return report


def report_from_copy(
    spark: SparkSession,
    data_dir: str,
    output: str,
    report_date: date,
    axis: str,
    flags: Sequence[str] = (),
    refresh: bool = True,
    wide: bool = True,
    rulebook: Rulebook = Rulebook(),
) -> DataFrame:
    """Publish all six funnel measures by axis and flag, using only the stored copy.

    If `refresh` is False, the existing copy is used and the source submissions are not required.
    If `wide` is True, also publish the report pivoted by axis value, with one row per title.
    """
    reporting_base = build_reporting_base(spark, data_dir, output, refresh, rulebook)
    require_columns(reporting_base.columns, [axis, *flags], "The reporting base")
    report_dir = f"{output}/funnel_by_{axis}"
    report_quotes = funnel.add_recency_bucket(reporting_base, report_date)
    report_quotes = _add_pending_probability(
        report_quotes, report_date, f"{report_dir}_lag_model/{report_date}"
    )
    report = materialize(
        funnel.aggregate_funnel_by_flag(report_quotes, axis, flags, ["pending"])
    )
    write_report_set(report, f"{report_dir}/{report_date}")
    if wide:
        write_report_set(
            funnel.pivot_report(report, "title"), f"{report_dir}_wide/{report_date}"
        )
    return report


def backtest_rulebook(
    spark: SparkSession,
    data_dir: str,
    output: str,
    closing_month: str,
    rulebook: Rulebook = Rulebook(),
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """Publish the quotes, policies, premium and claims each successive rule would exclude."""
    vehicles = read_table(spark, data_dir, "vehicles")
    base_quotes = quotes.quotation_base(
        read_table(spark, data_dir, "submissions"), vehicles
    )
    policy_results = read_policy_results(spark, data_dir, closing_month, calendar)
    backtest = backtest_rules(
        underwriting_rules(base_quotes, rulebook), policy_results, rulebook.steps()
    )
    return write_report_set(backtest, f"{output}/rulebook_backtest")


def backfill_funnel(
    spark: SparkSession,
    data_dir: str,
    output: str,
    first_date: date,
    last_date: date,
    redo: bool = False,
    dates_per_pass: int = 31,
) -> DataFrame:
    """Backfill funnel totals for a date range, writing one partition per report date.

    Progress is saved after each batch. Existing partitions are skipped unless `redo` is set,
    and partitions outside the range are not modified.
    """
    if last_date < first_date:
        raise ValueError("The last report date is before the first")
    table = StoredTable(spark, f"{output}/funnel_history", partition_by=["report_date"])
    completed_dates = set() if redo else table.partitions()
    dates = (
        first_date + timedelta(offset)
        for offset in range((last_date - first_date).days + 1)
    )
    missing_dates = [day for day in dates if str(day) not in completed_dates]
    for start in range(0, len(missing_dates), dates_per_pass):
        batch = missing_dates[start : start + dates_per_pass]
        totals = funnel.funnel_history(
            read_table(spark, data_dir, "submissions"), batch
        )
        table.replace_partitions(totals.repartition(len(batch), "report_date"), batch)
    return table.read().where(F.col("report_date").between(first_date, last_date))


def compare_footprint(
    spark: SparkSession,
    data_dir: str,
    output: str,
    day: date,
    comparison_day: date,
    campaign: str,
) -> DataFrame:
    """Publish volume, footprint and conversion for two days, by dimension and channel."""
    submissions = read_table(spark, data_dir, "submissions")
    counts = comparison.compute_two_day_counts(
        submissions, (day, comparison_day), campaign
    )
    report = comparison.footprint_conversion(counts)
    return _publish_comparison(report, f"{output}/footprint_conversion/{day}")


def compare_mix(
    spark: SparkSession,
    data_dir: str,
    output: str,
    day: date,
    comparison_day: date,
    campaign: str,
) -> DataFrame:
    """Publish the category mix at each funnel stage for two days, by dimension and channel."""
    submissions = read_table(spark, data_dir, "submissions")
    counts = comparison.compute_two_day_counts(
        submissions, (day, comparison_day), campaign
    )
    report = comparison.mix_distribution(counts)
    return _publish_comparison(report, f"{output}/mix_distribution/{day}")


def production_report(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Publish daily account cohorts and the list of accounts that bound more than once."""
    submissions = read_table(spark, data_dir, "submissions")
    write_report_set(
        cohorts.find_repeat_bindings(submissions), f"{output}/multi_policy_accounts"
    )
    attributed_quotes = cohorts.attribute_conversion(
        quotes.add_funnel_flags(submissions)
    )
    daily_cohorts = (
        cohorts.compare_first_last_cohorts(attributed_quotes)
        .coalesce(1)
        .sortWithinPartitions("quote_day")
    )
    return write_report_set(daily_cohorts, f"{output}/production_conversion")


def conversion_by_factor(
    spark: SparkSession, data_dir: str, output: str, factor: str = "vehicle_age"
) -> DataFrame:
    """Publish account footprint and conversion by a column or derived age of the first quote."""
    enriched_quotes = quotes.enrich_quotes(read_table(spark, data_dir, "submissions"))
    first_quotes = cohorts.attribute_conversion(
        enriched_quotes, [factor], which=["first"]
    )
    rates = cohorts.compute_cohort_conversion(first_quotes, [factor])
    return write_report_set(rates, f"{output}/conversion_by_{factor}")


def _count_quotes(stages: dict[str, DataFrame], report_date: date) -> DataFrame:
    """Count total and bound quotes per stage, both overall and after the report date."""
    is_after_report_date = F.col("quote_day") > report_date
    measures = {
        "quotes": F.count("*"),
        "bound_quotes": F.count_if("bound"),
        "later_quotes": F.count_if(is_after_report_date),
        "later_bound": F.count_if(is_after_report_date & F.col("bound")),
    }
    return control_totals(stages, measures)


def _add_pending_probability(
    report_quotes: DataFrame, report_date: date, model_path: str
) -> DataFrame:
    """Fit and publish the lag model, then add each quote's `pending` conversion probability."""
    models = lag.fit_conversion_lag(
        report_quotes.withColumn("prospect_id", F.col("person_id"))
    )
    coefficients = lag.build_coefficient_table(
        report_quotes.sparkSession, list(models.values())
    )
    publish_summary(coefficients.coalesce(1), model_path)
    scored_quotes = lag.pending_conversion(report_quotes, models["bound"], report_date)
    return scored_quotes.withColumnRenamed("probability", "pending")


def _validate_bound_count(report: DataFrame, expected_count: int) -> None:
    is_grand_total = (F.col("title") == funnel.TOTAL) & (
        F.col("bucket") == funnel.TOTAL
    )
    total_row = report.where("channel = 'total'").where(is_grand_total).first()
    actual_count = total_row["policies"] if total_row else 0
    if actual_count != expected_count:
        raise ControlError(
            f"The report counts {actual_count} bound quotes, the source {expected_count}"
        )


def _publish_pivoted_report(
    report: DataFrame, layout: layouts.FunnelLayout, path: str
) -> None:
    """Pivot, sort and write the report in one task; the layout limits it to a few hundred rows."""
    partition_cols = ["channel"] if layout.per_channel else []
    measure_cols = report.drop(*partition_cols, "title", "bucket").columns
    line_numbers = {
        row.title: line
        for line, row in enumerate(funnel.build_report_rows(layout.groups), 1)
    }
    pivoted_report = pivot_measures(
        report.coalesce(1),
        [*partition_cols, "title"],
        "bucket",
        _BUCKET_SUFFIXES,
        measure_cols,
    )
    numbered_report = pivoted_report.select(
        recode("title", line_numbers, "int").alias("line"), "*"
    )
    write_report_set(
        numbered_report.sortWithinPartitions(*partition_cols, "line"),
        path,
        partition_cols,
    )


def _publish_comparison(report: DataFrame, path: str) -> DataFrame:
    partition_cols = ("dimension", "channel")
    partitioned_report = report.repartition(len(comparison.DIMENSIONS), *partition_cols)
    sorted_report = partitioned_report.sortWithinPartitions(
        *partition_cols, "position", "category"
    )
    return write_report_set(sorted_report, path, partition_cols).drop("position")
