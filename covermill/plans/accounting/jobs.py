"""Jobs that run the monthly close and maintain the ledger and current invoices tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.numbers import totals
from covermill.operators import ledger, portfolio, reconciliation, statements
from covermill.operators.claims import (
    aggregate_claim_totals,
    join_claims_to_policies,
    fill_missing_months,
)
from covermill.operators.invoices import detect_invoice_changes
from covermill.operators.joins import lookup_join
from covermill.operators.periods import Calendar
from covermill.operators.policies import SEGMENT, extract_policies
from covermill.operators.quotes import risk_bands
from covermill.plans.reporting import publish_summary
from covermill.schemas import INVOICES, require_columns
from covermill.sources.stored import (
    StoredTable,
    open_partitions,
    write_report_set,
    write_table,
)
from covermill.sources.tables import ParquetInbox, enforce_schema, read_table
from covermill.workspace import run_concurrently, materialize, stage


def close_accounts(
    spark: SparkSession,
    data_dir: str,
    output: str,
    closing_month: str,
    run_date: date,
    calendar: Calendar = Calendar(),
    by: Sequence[str] = SEGMENT,
) -> DataFrame:
    """Publish the reinsurer statement, with its control totals and reconciliation exceptions.

    `by` lists the submission columns or risk bands that define a segment. Nothing is published if a
    coverage period extends past the calendar. The statement is written last, so its presence
    implies that the controls have run. A rerun overwrites all outputs.
    """
    return _CloseInputs(spark, data_dir, closing_month, calendar, by).publish_statement(
        output, run_date
    )


def close_portfolio(
    spark: SparkSession,
    data_dir: str,
    output: str,
    closing_month: str,
    run_date: date,
    by: Sequence[str],
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """Close the accounts for a given segmentation and publish year-to-date results with subtotals.

    Also publishes the totals dropped because of a missing policy or segment, grouped by reason.
    """
    inputs = _CloseInputs(spark, data_dir, closing_month, calendar, by)
    inputs.publish_statement(output, run_date)
    results = portfolio.policy_results(
        inputs.postings, inputs.claims, calendar, closing_month
    )
    segments = materialize(
        portfolio.aggregate_segment_results(results, inputs.policies, by)
    )
    dropped_by_reason = segments.where("dropped IS NOT NULL").groupBy("dropped")
    publish_summary(
        dropped_by_reason.agg(*totals(portfolio.RESULT_MEASURES)),
        f"{output}/dropped_totals",
    )
    return write_report_set(
        portfolio.add_subtotals(segments, by), f"{output}/year_to_date"
    )


def restate_closed_months(
    spark: SparkSession,
    data_dir: str,
    output: str,
    closing_month: str,
    cut_off: date,
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """Publish adjustments to closed months from late-arriving invoice rows, with monthly totals."""
    invoices = read_table(spark, data_dir, "invoices")
    changes = ledger.restate_ledger(invoices, calendar, closing_month, cut_off)
    adjustments = write_table(changes, f"{output}/ledger_adjustments")
    monthly_totals = adjustments.groupBy("accounting_period").agg(
        F.count("*").alias("invoices"),
        F.expr("sum(written_current - written_closed) AS written_adjustment"),
        F.expr("sum(earned_current - earned_closed) AS earned_adjustment"),
    )
    publish_summary(monthly_totals, f"{output}/adjustment_totals")
    return adjustments


def build_ledger(
    spark: SparkSession,
    data_dir: str,
    output: str,
    run_date: date,
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """Publish the premium ledger with a `run_date` column, partitioned by month."""
    invoices = read_table(spark, data_dir, "invoices")
    shares = ledger.compute_invoice_shares(
        invoices, calendar, ledger.compute_validated_invoice_stats(invoices, calendar)
    )
    entries = ledger.premium_ledger(stage(shares), calendar)
    with_run_date = entries.withColumn("run_date", F.lit(run_date))
    with open_partitions(spark, calendar.size):
        return write_table(
            with_run_date, f"{output}/premium_ledger", ["accounting_period"]
        )


def read_policies(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row per policy number with the requested submission columns or risk bands."""
    submissions = read_table(spark, data_dir, "submissions")
    if not set(columns) <= set(submissions.columns):
        submissions = risk_bands(submissions)
    require_columns(submissions.columns, columns, "A policy")
    return extract_policies(submissions, columns)


def read_policy_results(
    spark: SparkSession, data_dir: str, closing_month: str, calendar: Calendar
) -> DataFrame:
    """Compute year-to-date `policy_results` from `data_dir`, up to the closing month."""
    shares = ledger.compute_invoice_shares(
        read_table(spark, data_dir, "invoices"), calendar
    )
    postings = materialize(ledger.aggregate_period_postings(shares))
    claims = read_table(spark, data_dir, "claims")
    return portfolio.policy_results(postings, claims, calendar, closing_month)


def merge_invoices(spark: SparkSession, inbox: str, output: str) -> DataFrame:
    """Upsert each new batch in the inbox into the current invoices table and return the table.

    A batch is one Parquet file or directory, moved into the inbox once complete. Only changed
    invoices are written, and a restart resumes from the first unmerged batch.
    """
    return merge_invoice_batches(spark, ParquetInbox(spark, inbox), output)


def merge_invoice_batches(
    spark: SparkSession, batches: Mapping[str, DataFrame], output: str
) -> DataFrame:
    """Upsert named invoice batches from any source. See `merge_invoices`."""
    invoice_table = StoredTable(spark, f"{output}/current_invoices", key=["invoice_id"])
    for batch_name in batches:
        if not invoice_table.has(batch_name):
            batch = enforce_schema(
                batches[batch_name], INVOICES, f"Batch {batch_name}"
            ).select(*INVOICES)
            existing_invoices = (
                invoice_table.read_around(batch) if invoice_table.exists() else None
            )
            changes = detect_invoice_changes(batch, existing_invoices)
            invoice_table.upsert(changes.drop("previous"), batch_name)
    return invoice_table.read()


def refresh_ledger(
    spark: SparkSession, inbox: str, output: str, calendar: Calendar = Calendar()
) -> DataFrame:
    """Incrementally update the stored ledger with each new invoice batch in the inbox.

    Invoice rows are append-only. Only the policies in a batch are recomputed and rewritten, and
    batches that were already applied are skipped. Returns the stored ledger.
    """
    return refresh_ledger_batches(spark, ParquetInbox(spark, inbox), output, calendar)


def refresh_ledger_batches(
    spark: SparkSession,
    batches: Mapping[str, DataFrame],
    output: str,
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """Update the stored ledger with named batches from any source. See `refresh_ledger`."""
    invoice_table = StoredTable(
        spark, f"{output}/received_invoices", cluster_by=["policy_number"]
    )
    ledger_table = StoredTable(spark, f"{output}/running_ledger", key=["policy_number"])
    for batch_name in batches:
        if ledger_table.has(batch_name):
            continue
        batch = enforce_schema(
            batches[batch_name], INVOICES, f"Batch {batch_name}"
        ).select(*INVOICES)
        ledger.compute_validated_invoice_stats(batch, calendar)
        affected_invoices = invoice_table.append(batch, batch_name).read_around(batch)
        if ledger_table.exists():
            batch_keys = stage(batch.select("policy_number").distinct())
            affected_invoices = materialize(
                lookup_join(
                    affected_invoices, batch_keys, ["policy_number"], "left_semi"
                )
            )
        shares = ledger.compute_invoice_shares(affected_invoices, calendar)
        ledger_table.upsert(ledger.premium_ledger(shares, calendar), batch_name)
    return ledger_table.read()


def compute_ledger_totals(entries: DataFrame) -> DataFrame:
    """Compute monthly row counts, policy counts and premium totals for comparing ledger copies."""
    return entries.groupBy("accounting_period").agg(
        F.count("*").alias("ledger_rows"),
        F.count_distinct("policy_number").alias("policies"),
        *totals(ledger.PREMIUMS),
    )


class _CloseInputs:
    """Shared inputs for a monthly close. Invoices are scanned twice and submissions once."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        closing_month: str,
        calendar: Calendar,
        by: Sequence[str],
    ) -> None:
        calendar.index(closing_month)
        self.closing_month = closing_month
        self.calendar = calendar
        self.by = by
        self.claims = read_table(spark, data_dir, "claims")
        invoices = read_table(spark, data_dir, "invoices")
        policies = read_policies(spark, data_dir, by)
        (self.census, self.postings), (self.policies, self.losses) = run_concurrently(
            spark, lambda: self._post(invoices), lambda: self._total_claims(policies)
        )

    def publish_statement(self, output: str, run_date: date) -> DataFrame:
        *_, statement = run_concurrently(
            self.claims.sparkSession,
            lambda: self._publish_controls(output),
            lambda: self._publish_exceptions(output),
            lambda: materialize(self._statement(run_date)),
        )
        return write_report_set(statement, f"{output}/reinsurer_statement")

    def _post(self, invoices: DataFrame) -> tuple[DataFrame, DataFrame]:
        invoice_stats = ledger.compute_validated_invoice_stats(invoices, self.calendar)
        shares = ledger.compute_invoice_shares(invoices, self.calendar, invoice_stats)
        return invoice_stats, materialize(ledger.aggregate_period_postings(shares))

    def _total_claims(self, policies: DataFrame) -> tuple[DataFrame, DataFrame]:
        policies = materialize(policies)
        joined = join_claims_to_policies(self.claims, policies)
        return policies, materialize(
            aggregate_claim_totals(joined, self.calendar, self.by)
        )

    def _publish_controls(self, output: str) -> None:
        controls = reconciliation.compute_accounting_controls(
            self.census, self.postings, self.losses, self.calendar, self.by
        )
        publish_summary(controls.coalesce(1), f"{output}/control_totals")

    def _publish_exceptions(self, output: str) -> None:
        exceptions = reconciliation.reconcile_ledger(self.postings)
        exceptions = write_report_set(exceptions, f"{output}/reconciliation")
        publish_summary(
            reconciliation.exception_counts(exceptions), f"{output}/exception_counts"
        )

    def _statement(self, run_date: date) -> DataFrame:
        calendar, by = self.calendar, self.by
        statement = statements.reinsurer_statement(
            statements.compute_reinsurer_premium(
                self.postings, self.policies, calendar, self.closing_month, by
            ),
            fill_missing_months(self.losses, calendar, by),
            by,
        )
        key_columns = ["accounting_period", *by]
        measures = statement.drop(*key_columns).columns
        with_run_date = statement.select(
            *key_columns, F.lit(run_date).alias("run_date"), *measures
        )
        # There is only one row per month and segment, so use a single sorted file for readability.
        return with_run_date.coalesce(1).sortWithinPartitions(*key_columns)
