"""Streaming jobs. Each maintains `<output>/<name>/current` and returns it on completion.

Watermarks are not used because they drop late rows. Unbounded state is therefore persisted in
tables alongside the result instead of in executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from covermill.operators.claims import IS_OPEN, join_claims_to_policies
from covermill.operators.documents import IS_COMPLETED
from covermill.operators.fraud import (
    REVIEW_NOTES,
    FraudRules,
    filter_claims_for_review,
    watched_policies,
)
from covermill.operators.invoices import detect_invoice_changes
from covermill.operators.joins import lookup_join
from covermill.operators.ledger import PREMIUM
from covermill.operators.policies import IS_BOUND
from covermill.operators.prospects import PROSPECT_KEY
from covermill.sources.stored import StoredTable
from covermill.sources.tables import read_table
from covermill.streaming import increments
from covermill.streaming.feeds import TriggerConfig, run_micro_batches
from covermill.workspace import materialize, new_scratch_folder, stage


def track_footprint(
    spark: SparkSession,
    data_dir: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain daily volume, footprint and conversion per channel.

    Late-arriving quotes update the day they were created on.
    """
    job_dir = f"{output}/daily_footprint"
    result_table = StoredTable(spark, f"{job_dir}/current")

    def process_batch(quotes: DataFrame, batch_id: str) -> None:
        # The result has only two rows per day, so it also serves as the state table.
        result_table.replace(
            increments.daily_footprint(quotes, _read_previous_state(result_table)),
            batch_id,
        )

    required_cols = [
        "submission_created_at",
        "is_from_aggregator",
        "has_formulas",
        "bind_date",
    ]
    run_micro_batches(
        spark, data_dir, {"submissions": required_cols}, process_batch, job_dir, pace
    )
    return result_table.read()


def alert_on_requotes(
    spark: SparkSession,
    data_dir: str,
    output: str,
    many_quotes: int = 10,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain one alert per prospect with more than `many_quotes` quotes."""
    job_dir = f"{output}/requote_alerts"
    result_table = StoredTable(spark, f"{job_dir}/current", key=PROSPECT_KEY)
    stats_table = StoredTable(spark, f"{job_dir}/tallies", key=PROSPECT_KEY)
    required_cols = [*PROSPECT_KEY, "submission_created_at"]

    def process_batch(quotes: DataFrame, batch_id: str) -> None:
        quotes = quotes.dropna(subset=required_cols)
        previous_stats = _read_previous_state(stats_table, around=quotes)
        updated_stats = materialize(
            increments.update_quote_stats(quotes, previous_stats, many_quotes + 1)
        )
        result_table.upsert(
            increments.requote_alerts(updated_stats, many_quotes), batch_id
        )
        stats_table.upsert(updated_stats, batch_id)

    run_micro_batches(
        spark,
        data_dir,
        {"submissions": [*required_cols, "period_status"]},
        process_batch,
        job_dir,
        pace,
    )
    return result_table.read()


def screen_claims(
    spark: SparkSession,
    data_dir: str,
    output: str,
    rules: FraudRules = FraudRules(),
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append an alert for each incoming open claim that has a fraud indicator.

    Policies and the watch list are read once, when the job starts.
    """
    job_dir = f"{output}/claim_alerts"
    result_table = StoredTable(spark, f"{job_dir}/current")
    watch_list = read_table(spark, data_dir, "pricing_watch")
    policies_table = StoredTable(
        spark, new_scratch_folder(spark, "policies"), cluster_by=["policy_number"]
    )
    policies_table.replace(
        watched_policies(read_table(spark, data_dir, "submissions"), watch_list)
    )

    def process_batch(claims: DataFrame, batch_id: str) -> None:
        claims = claims.where(IS_OPEN)
        policy_keys = stage(
            claims.selectExpr("policy_name AS policy_number").distinct()
        )
        matched_policies = policies_table.read_around(policy_keys).join(
            policy_keys, "policy_number", "left_semi"
        )
        alerts = filter_claims_for_review(
            join_claims_to_policies(claims, matched_policies), rules
        )
        result_table.append(
            alerts.select("claim_id", "policy_id", "loss_date", *REVIEW_NOTES), batch_id
        )

    required_cols = [
        "claim_id",
        "policy_name",
        "claim_date",
        "date_opened",
        "status",
        "accident_type",
    ]
    run_micro_batches(
        spark, data_dir, {"claims": required_cols}, process_batch, job_dir, pace
    )
    return result_table.read()


def track_written_premium(
    spark: SparkSession,
    data_dir: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the invoice count and premium per binding month, using the latest versions."""
    job_dir = f"{output}/written_premium"
    result_table = StoredTable(spark, f"{job_dir}/current")
    invoices_table = StoredTable(spark, f"{job_dir}/invoices", key=["invoice_id"])
    order_cols = ("update_time", PREMIUM, "policy_period_bound_date")

    def process_batch(invoices: DataFrame, batch_id: str) -> None:
        changes = materialize(
            detect_invoice_changes(
                invoices,
                _read_previous_state(invoices_table, around=invoices),
                order_cols,
            )
        )
        result_table.replace(
            increments.written_premium(changes, _read_previous_state(result_table)),
            batch_id,
        )
        invoices_table.upsert(changes.drop("previous"), batch_id)

    run_micro_batches(
        spark,
        data_dir,
        {"invoices": ["invoice_id", *order_cols]},
        process_batch,
        job_dir,
        pace,
    )
    return result_table.read()


def match_signatures(
    spark: SparkSession,
    data_dir: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Match bound submissions to the policyholder's completed signature, in either arrival order.

    Signatures are deduplicated by email address before the join. A stream-stream join would
    instead pair every policy of a shared address with each of its signatures.
    """
    job_dir = f"{output}/signed_contracts"
    join_key = ["ph_email"]
    result_table = StoredTable(spark, f"{job_dir}/current", key=["job_number"])
    signers_table = StoredTable(spark, f"{job_dir}/signers", key=join_key)
    policies_table = StoredTable(spark, f"{job_dir}/policies", cluster_by=join_key)

    def process_batch(
        submissions: DataFrame, signatures: DataFrame, batch_id: str
    ) -> None:
        bound_policies = (
            submissions.where(IS_BOUND).drop("period_status").dropna(subset=join_key)
        )
        completed_signatures = signatures.where(IS_COMPLETED).withColumnRenamed(
            "recipient_email", *join_key
        )
        completed_signatures = completed_signatures.dropna(subset=join_key)
        batch_keys = stage(
            bound_policies.select(join_key)
            .union(completed_signatures.select(join_key))
            .distinct()
        )
        known_signers = _read_previous_state(signers_table, around=batch_keys)
        if known_signers is not None:
            known_signers = known_signers.join(batch_keys, join_key, "left_semi")
        new_signers = stage(
            increments.find_new_signers(completed_signatures, known_signers)
        )
        candidate_policies = (
            bound_policies.union(policies_table.read_around(new_signers))
            if policies_table.exists()
            else bound_policies
        )
        matches = lookup_join(candidate_policies, new_signers, join_key, "inner")
        if known_signers is not None:
            unmatched_policies = lookup_join(
                bound_policies, new_signers, join_key, "left_anti"
            )
            matches = matches.union(
                lookup_join(unmatched_policies, known_signers, join_key, "inner")
            )
        result_table.upsert(matches, batch_id)
        signers_table.upsert(new_signers, batch_id)
        policies_table.append(bound_policies, batch_id)

    feeds = {
        "submissions": ["job_number", "policy_number", "ph_email", "period_status"],
        "signatures": ["recipient_email", "etat", "sent_at"],
    }
    run_micro_batches(spark, data_dir, feeds, process_batch, job_dir, pace)
    return result_table.read()


def _read_previous_state(
    table: StoredTable, around: DataFrame | None = None
) -> DataFrame | None:
    """Read the prior state, if any, optionally pruned to the part that may match `around`."""
    if not table.exists():
        return None
    return table.read() if around is None else table.read_around(around)
