"""Reconciliation of earned against written premium, with a drill-down into exceptions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from covermill.functions.columns import Expression, as_column
from covermill.functions.conditions import all_not_null
from covermill.functions.numbers import total, totals
from covermill.operators import ledger
from covermill.operators.joins import lookup_join
from covermill.operators.ledger import INVOICE_KEY, PREMIUM, PREMIUMS
from covermill.operators.ordering import top_n_per_key
from covermill.operators.periods import Calendar, build_month_calendar
from covermill.operators.policies import SEGMENT
from covermill.workspace import materialize

# The drill-down is meant for manual review. This limit also caps the broadcast size.
MAX_DETAILED_EXCEPTIONS = 1000


def reconcile_ledger(
    postings: DataFrame, period_tolerance: float = 0.1, invoice_tolerance: float = 0.01
) -> DataFrame:
    """Return the exceptions in the output of `aggregate_period_postings`, by `check_level`.

    A "period" fails if earned premium exceeds written premium; an "invoice" fails if they differ
    in either direction. `item` is the period id or the invoice number. Pooled invoices balance by
    construction and need no separate check.
    """
    item_cols = [
        F.col("policy_period_id").cast("string").alias("period"),
        F.col("invoice_number").alias("invoice"),
    ]
    balances = (
        postings.unpivot(["policy_number", *PREMIUMS], item_cols, "check_level", "item")
        .where("item IS NOT NULL")
        .groupBy("check_level", "policy_number", "item")
        .agg(*totals(PREMIUMS))
    )
    difference = F.expr("round(earned_premium - written_premium, 6)")
    is_mismatch = F.when(
        F.col("check_level") == "period", difference > period_tolerance
    ).otherwise(F.abs(difference) > invoice_tolerance)
    rounded_premiums = {name: F.round(name, 6) for name in PREMIUMS}
    return balances.where(is_mismatch).withColumns(
        {**rounded_premiums, "difference": difference}
    )


def get_exception_details(
    exceptions: DataFrame,
    invoices: DataFrame,
    policies: DataFrame,
    calendar: Calendar,
    n: int = 1,
) -> DataFrame:
    """Return the ledger rows and policy details for the first `n` exceptions per check level.

    A period exception includes all invoices of its policy; an invoice exception includes only that
    invoice. The ledger is built only for the selected policies.
    """
    if not 1 <= n <= MAX_DETAILED_EXCEPTIONS:
        raise ValueError(
            f"Drill down into 1 to {MAX_DETAILED_EXCEPTIONS} exceptions at a time"
        )
    is_period = F.col("check_level") == "period"
    item = F.col("item")
    candidates = exceptions.select(
        "check_level",
        "policy_number",
        F.when(~is_period, item).alias("only_invoice"),
        F.struct(
            "policy_number", F.when(is_period, item.try_cast("bigint")), item
        ).alias("order"),
    )
    top_exceptions = (
        top_n_per_key(candidates, ["check_level"], "order", n).drop("order").distinct()
    )
    exception_keys = F.broadcast(materialize(top_exceptions))

    def filter_by_policy(df: DataFrame) -> DataFrame:
        return df.join(exception_keys, "policy_number", "left_semi")

    shares = ledger.compute_invoice_shares(
        materialize(filter_by_policy(invoices)), calendar
    )
    details_df = (
        ledger.premium_ledger(shares, calendar)
        .join(exception_keys, "policy_number")
        .where("only_invoice IS NULL OR invoice_number = only_invoice")
        .select("check_level", *INVOICE_KEY, "accounting_period", *PREMIUMS)
    )
    return lookup_join(details_df, filter_by_policy(policies), ["policy_number"])


def exception_counts(exceptions: DataFrame) -> DataFrame:
    """Count the policy period and invoice exceptions returned by `reconcile_ledger`."""
    return exceptions.selectExpr(
        "count_if(check_level = 'period') AS periods",
        "count_if(check_level = 'invoice') AS invoices",
    )


def compute_accounting_controls(
    invoice_stats: DataFrame,
    postings: DataFrame,
    claims: DataFrame,
    calendar: Calendar,
    segment_cols: Sequence[str] = SEGMENT,
) -> DataFrame:
    """Return the row count and amount at each accounting `stage`, to show where amounts are lost.

    Reads only the outputs of `compute_invoice_stats`, `aggregate_period_postings` and
    `aggregate_claim_totals`, not the source tables.
    """
    has_segment = all_not_null(segment_cols)
    in_calendar = calendar.holds(F.col("loss_month"))
    invoice_stages = {
        "invoices": ("invoice_rows", PREMIUM),
        "invoices_keyed": ("if(keyed, invoice_rows, 0)", PREMIUM),
    }
    ledger_stages = {
        "ledger_written": ("written_rows", "written_premium"),
        "ledger_earned": ("earned_rows", "earned_premium"),
    }
    claim_stages = {
        "claims": ("claim_count", "claim_cost"),
        "claims_with_segment": (
            F.when(has_segment, F.col("claim_count")),
            "claim_cost",
        ),
        "claims_in_calendar": (
            F.when(has_segment & in_calendar, F.col("claim_count")),
            "claim_cost",
        ),
    }
    return (
        _stages(invoice_stats, invoice_stages)
        .union(
            _stages(ledger.aggregate_ledger_by_month(postings, calendar), ledger_stages)
        )
        .union(_stages(claims, claim_stages))
    )


def compute_monthly_controls(postings: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the ledger totals for every month, with the running unearned premium `balance`.

    In a consistent ledger the balance returns to 0 by the end of the calendar.
    """
    months = build_month_calendar(postings.sparkSession, calendar).select(
        "month", "accounting_period"
    )
    # The unpartitioned window is safe because there is only one row per month.
    balance = F.expr("sum(written_premium - earned_premium)").over(
        Window.orderBy("month")
    )
    return (
        months.join(
            ledger.aggregate_ledger_by_month(postings, calendar), "month", "left"
        )
        .fillna(0)
        .withColumn("balance", F.round(balance, 2))
        .drop("month")
    )


def _stages(df: DataFrame, stages: Mapping[str, tuple[Expression, str]]) -> DataFrame:
    """Return control totals per stage, given each stage's row count expression and amount."""
    stage_structs = []
    for stage, (count_expr, amount_expr) in stages.items():
        row_count = as_column(count_expr).cast("bigint")
        total_amount = total(amount_expr, row_count > 0).cast("double")
        stage_structs.append(F.struct(F.lit(stage), total(row_count), total_amount))
    totals_df = df.agg(F.array(*stage_structs).alias("stages"))
    return totals_df.select(F.inline("stages")).toDF("stage", "row_count", "amount")
