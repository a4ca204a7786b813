"""Jobs that build base tables and extracts for analysts and downstream jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.conditions import any_of, first_match
from covermill.functions.dates import week_number
from covermill.operators import quotes
from covermill.operators.changes import (
    detect_row_changes,
    build_changed_range_filter,
    range_digests,
)
from covermill.operators.controls import ObservedControl
from covermill.operators.linkage import link_people, linkage_quality
from covermill.operators.patterns import mine_high_lift_patterns
from covermill.operators.policies import IS_BOUND
from covermill.operators.prospects import link_prospects, build_submission_watchlist
from covermill.operators.reshape import (
    nest_history,
    select_columns,
    unnest_histories,
    unnest_history,
)
from covermill.operators.rules import Rulebook, underwriting_rules
from covermill.operators.segments import segment_flags
from covermill.plans.reporting import publish_summary
from covermill.schemas import HISTORY_COLUMNS, VEHICLES
from covermill.sources.bucketed import read_table_set, write_table_set
from covermill.sources.delimited import read_delimited
from covermill.sources.stored import write_report_set, write_table
from covermill.sources.tables import read_table

QUOTE_COUNT_AGGREGATES = {"quotes": "count(*)", "bound_quotes": f"count_if({IS_BOUND})"}

BASE_COLUMNS = (
    "job_number",
    "prospect_id",
    *quotes.AGES,
    *quotes.VEHICLE_ATTRIBUTES,
    *quotes.HISTORY_COUNTS,
    "months_insured",
    "bound",
)

# A quick extract selects these columns. A full extract drops any SUPPRESSED_COLUMNS not listed here.
EXTRACT_COLUMNS = (
    "job_number",
    "account_id",
    "policy_id",
    "policy_number",
    "quote_day",
    "bind_date",
    "channel",
    "online_offline",
    "ph_email",
    "md_prefix",
    "md_crm_coefficient",
    "md_license_country",
    "vh_sra_code",
    "vh_license_plate",
    "vh_annual_km",
    "package_name",
    "total_premium_rpt",
)
SUPPRESSED_COLUMNS = (
    "ph_first_name",
    "ph_last_name",
    "ph_phone",
    "ph_email",
    "vh_sra_code",
)

# Candidate features for underwriting rules that are missing from the rulebook.
REFUSAL_FEATURES = (
    *quotes.RISK_BANDS,
    "groupe",
    "classe",
    "policy_risk_profile",
    "md_code_departement",
    "vh_usage",
    "package_name",
)

_COPY = "submission_snapshot"
_HISTORY = "history"
_DIGESTS = "range_digests"


def snapshot_submissions(
    spark: SparkSession,
    data_dir: str,
    output: str,
    refresh: bool = True,
    buckets: int | None = None,
) -> dict[str, DataFrame]:
    """Return the snapshot tables: "submissions" without its array columns, and one per history.

    With `refresh`, all five tables are first replaced atomically. Otherwise the source isn't read.
    """
    if refresh:
        write_submissions_snapshot(
            read_table(spark, data_dir, "submissions"), output, buckets
        )
    tables = read_table_set(spark, f"{output}/{_COPY}")
    return {name: tables[name] for name in ("submissions", *HISTORY_COLUMNS)}


def write_submissions_snapshot(
    submissions: DataFrame, output: str, buckets: int | None = None
) -> None:
    """Write `submissions` and its range digests as the current snapshot, bucketed by job number."""
    history_entries = unnest_histories(
        submissions, "job_number", HISTORY_COLUMNS, _HISTORY
    )
    columns = {
        name: unnest_history(submissions, "job_number", name).columns
        for name in HISTORY_COLUMNS
    }
    digests = range_digests(submissions, "job_number").withColumnRenamed(
        "low", "job_number"
    )
    tables = {
        "submissions": submissions.drop(*HISTORY_COLUMNS),
        _HISTORY: history_entries,
        _DIGESTS: digests,
    }
    write_table_set(
        tables, f"{output}/{_COPY}", "job_number", buckets, {_HISTORY: columns}
    )


def compare_copies(
    spark: SparkSession, new: str, output: str, old: str | None = None
) -> DataFrame:
    """Diff two snapshots and publish the new, changed and removed quotes with their counts.

    `new` and `old` are `snapshot_submissions` output paths. Without `old`, `new` is compared with its
    previous version. Only key ranges whose digests differ are scanned, and the source isn't read.
    """
    old_snapshot = read_table_set(spark, f"{old or new}/{_COPY}", previous=old is None)
    snapshots = old_snapshot, read_table_set(spark, f"{new}/{_COPY}")
    digests = [
        snapshot.pop(_DIGESTS).withColumnRenamed("job_number", "low")
        for snapshot in snapshots
    ]
    filter_changed_ranges = build_changed_range_filter(*digests, "job_number")
    pruned = (
        {name: filter_changed_ranges(df) for name, df in snapshot.items()}
        for snapshot in snapshots
    )
    diff = detect_row_changes(*map(restore_submissions, pruned), "job_number")
    changes = write_table(diff, f"{output}/submission_changes")

    change_types = ("new", "changed", "removed")
    row_count = digests[1].selectExpr("coalesce(sum(row_count), 0)").first()[0]
    counts = changes.selectExpr(
        *(f"count_if(change_type = '{kind}') AS {kind}" for kind in change_types)
    )
    counts = counts.selectExpr("*", f"{row_count} - new - changed AS unchanged")
    publish_summary(counts, f"{output}/submission_change_counts")
    return changes


def restore_submissions(snapshot: Mapping[str, DataFrame]) -> DataFrame:
    """Join a snapshot's five tables back into nested submissions. Bucketing avoids a shuffle."""
    submissions = snapshot["submissions"]
    for name in HISTORY_COLUMNS:
        submissions = nest_history(submissions, snapshot[name], "job_number", name)
    return submissions


def build_quotation_base(
    spark: SparkSession,
    data_dir: str,
    output: str,
    columns: Sequence[str] = BASE_COLUMNS,
) -> DataFrame:
    """Publish each quote with its prospect, ages, vehicle and history totals.

    Nothing is published if the enrichment changes the total or bound quote count.
    """
    control = ObservedControl(QUOTE_COUNT_AGGREGATES)
    submissions = control.watch(
        "submissions", read_table(spark, data_dir, "submissions")
    )
    enriched = quotes.quotation_base(
        submissions, read_table(spark, data_dir, "vehicles")
    )
    base = control.watch("quotation_base", link_prospects(enriched, readable=True))
    result = select_columns(base, columns)
    return write_table(result, f"{output}/quotation_base", check=control.verify)


def build_reporting_base(
    spark: SparkSession,
    data_dir: str,
    output: str,
    refresh: bool = True,
    rulebook: Rulebook = Rulebook(),
) -> DataFrame:
    """Publish each quote in the snapshot with all the dimensions used by funnel reports.

    Drops the policyholder and history columns, and adds the prospect, day, week, channel, ages,
    vehicle, segment flags and rule flags. Without `refresh`, only vehicles are read from `data_dir`.
    The job fails if the total or bound quote count differs from the snapshot's.
    """
    snapshot = snapshot_submissions(spark, data_dir, output, refresh)
    control = ObservedControl(QUOTE_COUNT_AGGREGATES)
    snapshot["submissions"] = control.watch("copy", snapshot["submissions"])
    base = (
        restore_submissions(snapshot)
        .transform(quotes.quotation_base, read_table(spark, data_dir, "vehicles"))
        .transform(link_prospects, readable=True)
        .transform(segment_flags)
        .transform(underwriting_rules, rulebook)
        .withColumn("week_number", week_number("quote_day"))
    )
    pii_columns = [name for name in base.columns if name.startswith("ph_")]
    result = control.watch("base", base).drop(*HISTORY_COLUMNS, *pii_columns)
    return write_table(result, f"{output}/reporting_base", check=control.verify)


def extract_submissions(
    spark: SparkSession,
    data_dir: str,
    output: str,
    mode: str = "quick",
    channel: str | None = None,
    campaign: str | None = None,
    status: str | None = None,
    day: date | None = None,
    keep: Sequence[str] = EXTRACT_COLUMNS,
    suppress: Sequence[str] = SUPPRESSED_COLUMNS,
) -> DataFrame:
    """Publish a "quick" or "full" extract partitioned by channel, without names or phone numbers."""
    filtered = quotes.filter_scope(
        read_table(spark, data_dir, "submissions"), channel, campaign, status, day
    )
    recorded_channel = first_match(
        (condition, name) for name, condition in quotes.RECORDED_CHANNELS.items()
    )
    labelled = filtered.withColumns(
        {"quote_day": F.expr(quotes.QUOTE_DAY), "channel": recorded_channel}
    )
    extract = select_columns(
        labelled, list(dict.fromkeys([*keep, "channel"])), suppress, mode
    )
    return write_table(extract, f"{output}/submission_extract", ["channel"])


def load_vehicle_catalog(
    spark: SparkSession, source: str, output: str, sep: str = ";"
) -> DataFrame:
    """Load the delimited vehicle catalogue into a typed table, adding the weight-to-power ratio."""
    vehicles = read_delimited(spark, source, VEHICLES, sep)
    return write_table(quotes.add_vehicle_features(vehicles), f"{output}/vehicles")


def build_watchlist(
    spark: SparkSession, data_dir: str, output: str, many_quotes: int = 10
) -> DataFrame:
    """Publish the quote count for each policy, as CSV that `review_claims` can read."""
    linked = link_prospects(read_table(spark, data_dir, "submissions"))
    return write_report_set(
        build_submission_watchlist(linked, many_quotes), f"{output}/quote_watchlist"
    )


def identify_people(
    spark: SparkSession, data_dir: str, output: str, min_probability: float = 0.9
) -> DataFrame:
    """Link quotes to people by fuzzy matching, and publish the links and fitted match weights."""
    return publish_resolved_identities(
        read_table(spark, data_dir, "submissions"), output, min_probability
    )


def publish_resolved_identities(
    submissions: DataFrame,
    output: str,
    min_probability: float = 0.9,
    answers: DataFrame | None = None,
) -> DataFrame:
    """Run the `identify_people` record linkage on any DataFrame of submissions.

    `answers` is optional ground truth in the format `linkage_quality` expects. It doesn't affect
    the linkage; if given, precision and recall are also published.
    """
    linked, weights = link_people(submissions, min_probability)
    people = write_table(linked, f"{output}/people")
    publish_summary(
        weights.to_table(people.sparkSession).coalesce(1), f"{output}/match_weights"
    )
    if answers is not None:
        publish_summary(linkage_quality(people, answers), f"{output}/linkage_quality")
    return people


def find_missing_rules(
    spark: SparkSession,
    data_dir: str,
    output: str,
    rulebook: Rulebook = Rulebook(),
    traits: Sequence[str] = REFUSAL_FEATURES,
    min_lift: float = 2.0,
    min_share: float = 0.01,
    min_refused: int = 5,
    max_traits: int = 3,
) -> DataFrame:
    """Publish feature combinations that the carrier often refuses but no rule excludes.

    Only quotes that were sent to the carrier and violate no rule are considered; those that got no
    price count as refused. See `mine_high_lift_patterns` for the thresholds.
    """
    sent_to_carrier = read_table(
        spark, data_dir, "submissions", where="carrier_quote_id IS NOT NULL"
    )
    base = quotes.quotation_base(
        sent_to_carrier, read_table(spark, data_dir, "vehicles")
    )
    eligible = underwriting_rules(base, rulebook).where(~any_of(rulebook.families()))
    thresholds = min_lift, min_share, min_refused, max_traits
    patterns = mine_high_lift_patterns(
        quotes.risk_bands(eligible), traits, "NOT viewed", *thresholds
    )
    renames = {"row_count": "quotes", "cases": "refused", "case_share": "refused_share"}
    report = (
        patterns.withColumnsRenamed(renames)
        .coalesce(1)
        .sortWithinPartitions(F.desc("refused"))
    )
    return write_report_set(report, f"{output}/unexplained_refusals")
