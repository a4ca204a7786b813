"""Named accounting queries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from covermill.operators import ledger, reconciliation, statements
from covermill.operators.claims import (
    aggregate_claim_totals,
    aggregate_claims_by_month,
    join_claims_to_policies,
)
from covermill.operators.periods import Calendar
from covermill.operators.policies import SEGMENT, audit_policy_numbers, extract_policies
from covermill.operators.reshape import cast_decimals_to_double
from covermill.plans.accounting import jobs
from covermill.plans.defaults import CALENDAR, CLOSING_MONTH, RUN_DATE
from covermill.plans.reporting import publish_summary
from covermill.sources.tables import read_table
from covermill.workspace import materialize, new_scratch_folder


def reinsurer_statement(
    spark: SparkSession,
    data_dir: str,
    closing_month: str = CLOSING_MONTH,
    run_date: date = RUN_DATE,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Return premium, exposure and claims per month and segment, up to the closing month."""
    output = new_scratch_folder(spark, "close")
    return jobs.close_accounts(
        spark, data_dir, output, closing_month, run_date, calendar
    )


def portfolio_accounts(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str] = ("package_name", "driver_band"),
    closing_month: str = CLOSING_MONTH,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Return year-to-date premium, claims and loss ratio per `by` segment, with subtotals."""
    output = new_scratch_folder(spark, "portfolio")
    return cast_decimals_to_double(
        jobs.close_portfolio(
            spark, data_dir, output, closing_month, RUN_DATE, by, calendar
        )
    )


def ledger_restatement(
    spark: SparkSession,
    data_dir: str,
    closing_month: str = CLOSING_MONTH,
    cut_off: date = date(2023, 7, 1),
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Return adjustments to closed months from late-arriving and corrected invoices."""
    output = new_scratch_folder(spark, "restatement")
    return jobs.restate_closed_months(
        spark, data_dir, output, closing_month, cut_off, calendar
    )


def premium_ledger(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return written and earned premium per invoice and month."""
    output = new_scratch_folder(spark, "ledger")
    return jobs.build_ledger(spark, data_dir, output, RUN_DATE, calendar).drop(
        "run_date"
    )


def policy_exposure(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return written, net written and earned exposure per policy period and month."""
    return ledger.compute_policy_exposure(
        materialize(_read_postings(spark, data_dir, calendar)), calendar
    )


def reinsurer_premium(
    spark: SparkSession,
    data_dir: str,
    closing_month: str = CLOSING_MONTH,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Return premium and exposure per month and segment, with unearned premium at the close."""
    postings = materialize(_read_postings(spark, data_dir, calendar))
    policies = _read_policy_segments(spark, data_dir)
    return statements.compute_reinsurer_premium(
        postings, policies, calendar, closing_month
    )


def segment_loss_ratio(
    spark: SparkSession,
    data_dir: str,
    closing_month: str = CLOSING_MONTH,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Return monthly and cumulative loss ratio and claim frequency per segment."""
    premium = reinsurer_premium(spark, data_dir, closing_month, calendar)
    claims = aggregate_claims_by_month(
        _read_segmented_claims(spark, data_dir), calendar
    )
    return statements.add_loss_ratios(statements.reinsurer_statement(premium, claims))


def unearned_snapshot(
    spark: SparkSession,
    data_dir: str,
    month: str = CLOSING_MONTH,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Return a month-end snapshot per segment, excluding policies bound after that month."""
    postings = materialize(_read_postings(spark, data_dir, calendar))
    return statements.compute_unearned_snapshot(
        postings, _read_policy_segments(spark, data_dir), calendar, month
    )


def unearned_rollforward(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return each segment's monthly premium movements and month-end unearned premium."""
    shares = ledger.compute_invoice_shares(
        read_table(spark, data_dir, "invoices"), calendar
    )
    return statements.compute_unearned_rollforward(
        shares, _read_policy_segments(spark, data_dir), calendar
    )


def ledger_reconciliation(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return policy periods and invoices whose earned and written amounts do not reconcile."""
    exceptions = materialize(
        reconciliation.reconcile_ledger(_read_postings(spark, data_dir, calendar))
    )
    counts = reconciliation.exception_counts(exceptions)
    publish_summary(counts, new_scratch_folder(spark, "exception-counts"))
    return exceptions


def ledger_exception_detail(
    spark: SparkSession, data_dir: str, n: int = 1, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return ledger rows and policy details for the first `n` exceptions at each level."""
    invoices = read_table(spark, data_dir, "invoices")
    policies = extract_policies(
        read_table(spark, data_dir, "submissions"),
        ["bind_date", "policy_period_start", "policy_period_end", "total_premium_rpt"],
    )
    postings = ledger.aggregate_period_postings(
        ledger.compute_invoice_shares(invoices, calendar)
    )
    exceptions = reconciliation.reconcile_ledger(postings)
    return cast_decimals_to_double(
        reconciliation.get_exception_details(
            exceptions, invoices, policies, calendar, n
        )
    )


def calendar_coverage(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Check whether the calendar spans all coverage periods and bind dates. Run before a close."""
    return ledger.calendar_coverage(read_table(spark, data_dir, "invoices"), calendar)


def accounting_control_totals(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return row counts and amounts at each step of the accounting pipeline."""
    invoices = read_table(spark, data_dir, "invoices")
    invoice_stats = materialize(ledger.compute_invoice_stats(invoices, calendar))
    postings = ledger.aggregate_period_postings(
        ledger.compute_invoice_shares(invoices, calendar, invoice_stats)
    )
    claim_totals = aggregate_claim_totals(
        _read_segmented_claims(spark, data_dir), calendar
    )
    return reconciliation.compute_accounting_controls(
        invoice_stats, postings, claim_totals, calendar
    )


def monthly_control_totals(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return monthly row counts, premium totals and the unearned balance for the whole ledger."""
    return reconciliation.compute_monthly_controls(
        _read_postings(spark, data_dir, calendar), calendar
    )


def policy_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find policy numbers that would cause a report to drop or double-count rows."""
    columns_by_table = {
        "invoices": ("policy_number", ledger.PREMIUM),
        "claims": ("policy_name", "total_cost"),
        "policy_documents": ("policy_number", None),
        "bound_policies": ("policy_number", None),
    }
    tables = {
        name: (read_table(spark, data_dir, name), *columns)
        for name, columns in columns_by_table.items()
    }
    return audit_policy_numbers(read_table(spark, data_dir, "submissions"), tables)


def _read_postings(spark: SparkSession, data_dir: str, calendar: Calendar) -> DataFrame:
    invoices = read_table(spark, data_dir, "invoices")
    return ledger.aggregate_period_postings(
        ledger.compute_invoice_shares(invoices, calendar)
    )


def _read_policy_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_policies(read_table(spark, data_dir, "submissions"), SEGMENT)


def _read_segmented_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_claims_to_policies(
        read_table(spark, data_dir, "claims"), _read_policy_segments(spark, data_dir)
    )
