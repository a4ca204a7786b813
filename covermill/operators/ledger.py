"""Written and earned premium and exposure.

An invoice is *written* in the month in which its policy period was bound and *earned* daily over
the cover period. The calculation is split so that reports need not explode every invoice by month:

1. `compute_invoice_stats` identifies multi-row invoices and computes the control totals.
2. `compute_invoice_shares` computes each invoice row's written and earned amounts over the whole
   calendar.
3. `aggregate_period_postings` aggregates the instalments of a policy period. Its output feeds the
   statements and controls.
4. `allocate_by_month` allocates these amounts to months. The allocation depends only on the
   `TERMS` columns, so rows may be pre-aggregated by any grouping key that includes them.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covermill.errors import ControlError
from covermill.functions.columns import alias_expressions
from covermill.functions.conditions import all_not_null, any_of, holds
from covermill.functions.numbers import share, total, totals
from covermill.operators.joins import add_group_aggregates, lookup_join
from covermill.operators.periods import (
    Calendar,
    label_months,
    explode_overlapping_months,
    overlapping_month_range,
)
from covermill.operators.reshape import union_tables
from covermill.workspace import stage

INVOICE_KEY = ("policy_number", "invoice_number")
TERMS = ("cover_start", "cover_end", "cover_days", "bound_month")
PREMIUM = "premium_ht_paid_to_insurer"

PREMIUMS = ("written_premium", "earned_premium")
RATIOS = ("written_ratio", "earned_ratio")
EXPOSURES = ("written_exposure", "net_written_exposure", "earned_exposure")

# The end date is the last covered day, so a one-year cover earns over 364 days.
_COVER_END = "date_sub(coalesce(policy_period_cancellation_date, policy_period_expiration_date), 1)"
_DURATION = "datediff(cover_end, cover_start)"


def calendar_coverage(invoices: DataFrame, calendar: Calendar) -> DataFrame:
    """Return a one-row summary comparing cover and binding dates with the calendar's range."""
    start = F.col("policy_period_effective_date")
    end = F.expr(_COVER_END)
    bound_in_calendar = calendar.holds(calendar.month_of("policy_period_bound_date"))
    return invoices.agg(
        F.count("*").alias("invoice_rows"),
        F.min(start).alias("first_effective"),
        F.min("policy_period_bound_date").alias("first_bound"),
        F.max(end).alias("last_end"),
        F.count_if(end > calendar.stop).alias("ends_after"),
        F.count_if(start < calendar.begin).alias("starts_before"),
        F.count_if(~bound_in_calendar).alias("bound_outside"),
    ).withColumn("covered", F.col("ends_after") == 0)


def compute_invoice_stats(invoices: DataFrame, calendar: Calendar) -> DataFrame:
    """Return totals per multi-row invoice, plus one null-key row per `keyed` value for the rest.

    Nearly all invoices have one row, so the result is small, yet its sums cover the whole table.
    """
    sum_exprs = {
        "invoice_rows": "1",
        "written_total": "written_weight",
        "earned_total": "earned_weight",
        PREMIUM: PREMIUM,
        "ends_after": (F.col("cover_end") > calendar.stop).cast("int"),
    }
    has_key = all_not_null(INVOICE_KEY)
    is_multi_row = has_key & (F.col("invoice_rows") > 1)
    key_columns = {name: F.when(is_multi_row, F.col(name)) for name in INVOICE_KEY}
    max_cover_end = F.max("cover_end").alias("cover_end")
    return (
        _add_terms_and_weights(invoices, calendar)
        .groupBy(*INVOICE_KEY)
        .agg(
            *alias_expressions(
                {name: total(amount) for name, amount in sum_exprs.items()}
            ),
            max_cover_end,
        )
        .groupBy(*alias_expressions({**key_columns, "keyed": has_key}))
        .agg(*totals(sum_exprs), max_cover_end)
    )


def compute_validated_invoice_stats(
    invoices: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return the staged invoice stats. Raise `ControlError` if a cover ends after the calendar."""
    invoice_stats = stage(compute_invoice_stats(invoices, calendar))
    out_of_range_count, max_cover_end = invoice_stats.agg(
        F.sum("ends_after"), F.max("cover_end")
    ).first()
    if out_of_range_count:
        raise ControlError(
            f"{out_of_range_count} invoice rows have a cover that ends after the calendar, "
            f"the last on {max_cover_end}; extend the calendar beyond {calendar.last}"
        )
    return invoice_stats


def compute_invoice_shares(
    invoices: DataFrame, calendar: Calendar, invoice_stats: DataFrame | None = None
) -> DataFrame:
    """Compute each invoice row's written and earned ratios and premiums over the calendar.

    Ratios are normalized per policy and invoice number, so `repeated` rows are not double-counted.
    For an invoice with no days of cover, such as one cancelled from inception, earned equals
    written. Rows with a null key are dropped. A cover that ends after the calendar fails the
    query, as it would be earned too fast. Pass `invoice_stats` to avoid recomputing them.
    """
    invoice_stats = (
        compute_invoice_stats(invoices, calendar)
        if invoice_stats is None
        else invoice_stats
    )
    multi_row_totals = invoice_stats.where("policy_number IS NOT NULL").select(
        *INVOICE_KEY, "invoice_rows", "written_total", "earned_total"
    )
    end = F.expr(_COVER_END)
    error_message = F.format_string(
        f"A cover ends on %s, after {calendar.stop}", end.cast("string")
    )
    is_valid = F.when(end > calendar.stop, F.raise_error(error_message)).otherwise(
        all_not_null(INVOICE_KEY)
    )
    weighted = _add_terms_and_weights(invoices.where(is_valid), calendar)
    written_ratio = share("written_weight", "coalesce(written_total, written_weight)")
    earned_ratio = F.coalesce(
        F.try_divide("earned_weight", F.coalesce("earned_total", "earned_weight")),
        (written_ratio == 1).cast("double"),
    )
    premium = F.coalesce("premium", F.lit(0.0))
    return lookup_join(weighted, multi_row_totals, INVOICE_KEY).select(
        *INVOICE_KEY,
        "policy_period_id",
        *TERMS,
        "premium",
        "is_cancellation",
        "cancelled",
        F.isnotnull("invoice_rows").alias("repeated"),
        written_ratio.alias("written_ratio"),
        earned_ratio.alias("earned_ratio"),
        (written_ratio * premium).alias("written_premium"),
        (earned_ratio * premium).alias("earned_premium"),
    )


def aggregate_period_postings(shares: DataFrame) -> DataFrame:
    """Sum invoice shares by policy period and terms, with the row count in `invoice_rows`.

    An invoice keeps its number only if it has multiple rows or its written and earned ratios
    differ. All other invoices are grouped under a null `invoice_number`.

    Net ratios exclude cancellations. Paying ratios exclude fees, which have zero premium.
    """
    is_irregular = F.expr("repeated OR written_ratio != earned_ratio")
    is_paying = F.expr("premium IS DISTINCT FROM 0")
    return (
        shares.withColumn(
            "invoice_number", F.when(is_irregular, shares["invoice_number"])
        )
        .groupBy(*INVOICE_KEY, "policy_period_id", *TERMS)
        .agg(
            F.count("*").alias("invoice_rows"),
            *totals([*PREMIUMS, *RATIOS]),
            total("written_ratio", "NOT cancelled").alias("net_written_ratio"),
            total("written_ratio", is_paying).alias("paying_ratio"),
            total("written_ratio", is_paying & ~shares["is_cancellation"]).alias(
                "net_paying_ratio"
            ),
        )
    )


def add_exposure(postings: DataFrame) -> DataFrame:
    """Add the `EXPOSURES` to the output of `aggregate_period_postings`, which is read twice.

    A policy period counts as one policy, however many invoices it has. Postings without a period
    id keep their premium and have no exposure.
    """
    with_totals = add_group_aggregates(
        postings,
        ["policy_period_id"],
        F.sum("written_ratio").alias("written_total"),
        F.sum("earned_ratio").alias("earned_total"),
    )
    exposures = {
        "written_exposure": share("written_ratio", "written_total"),
        "net_written_exposure": share("net_written_ratio", "written_total"),
        "earned_exposure": share("earned_ratio", "earned_total"),
    }
    return with_totals.withColumns(exposures).drop("written_total", "earned_total")


def allocate_by_month(
    df: DataFrame, calendar: Calendar, measures: Sequence[str]
) -> DataFrame:
    """Explode each row into one row per written or earned `month`, with that month's amounts.

    Measures whose name starts with `earned` are prorated by days of cover, or allocated to the
    binding month if there are none. All other measures are allocated to the binding month.
    """
    bound_month = F.when(calendar.holds(F.col("bound_month")), F.col("bound_month"))
    exploded = explode_overlapping_months(
        df, "cover_start", "cover_end", calendar, also=bound_month
    )
    earned_days = F.expr(
        f"nvl2(overlap_days, if({_DURATION} <= 1, 1, overlap_days), 0)"
    )
    written_fraction = F.expr("double(month <=> bound_month)")
    earned_fraction = F.coalesce(
        F.try_divide(earned_days, "cover_days"), written_fraction
    )
    # Adding zero normalizes -0.0 to 0.0 in months where a refund has a zero allocation.
    amounts = {
        name: F.col(name)
        * (earned_fraction if name.startswith("earned") else written_fraction)
        + 0.0
        for name in measures
    }
    return (
        exploded.where(earned_days + written_fraction > 0)
        .withColumns(amounts)
        .drop("overlap_days")
    )


def compute_monthly_totals(
    df: DataFrame, calendar: Calendar, group_by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum measures per group and `month`, pre-aggregating by `TERMS` before the allocation."""
    sums = totals(measures)
    by_terms = df.groupBy(*dict.fromkeys([*group_by, *TERMS])).agg(*sums)
    return (
        allocate_by_month(by_terms, calendar, measures)
        .groupBy(*group_by, "month")
        .agg(*sums)
    )


def premium_ledger(shares: DataFrame, calendar: Calendar) -> DataFrame:
    """Expand invoice shares to one row per invoice and month in which it is written or earned.

    Only multi-row invoices need re-aggregating; the rest are exploded without a shuffle.
    """
    measures = (*RATIOS, *PREMIUMS)
    single_row_ledger = allocate_by_month(
        shares.where("NOT repeated"), calendar, measures
    )
    multi_row_ledger = compute_monthly_totals(
        shares.where("repeated"), calendar, INVOICE_KEY, measures
    )
    return label_months(
        single_row_ledger.select(*multi_row_ledger.columns).union(multi_row_ledger),
        calendar,
    )


def restate_ledger(
    invoices: DataFrame, calendar: Calendar, closing_month: str, cut_off: date
) -> DataFrame:
    """Compute adjustments through `closing_month` from invoice rows updated on or after `cut_off`.

    Return one row per invoice and closed month whose written or earned premium changed by more
    than a cent, with both versions. The `cause` is "late" if the invoice had no rows at the close,
    otherwise "revised". Only invoices with rows on or after the cut-off are allocated to months.
    """
    is_late_update = holds(F.col("update_time") >= cut_off)
    affected_keys = (
        invoices.groupBy(*INVOICE_KEY)
        .agg(
            F.bool_or(is_late_update).alias("touched"),
            F.bool_and(is_late_update).alias("unseen"),
        )
        .where("touched")
        .selectExpr(*INVOICE_KEY, "if(unseen, 'late', 'revised') AS cause")
    )
    affected_invoices = stage(
        lookup_join(invoices, affected_keys, INVOICE_KEY, "inner")
    )
    versions = {
        "closed": affected_invoices.where(~is_late_update),
        "current": affected_invoices,
    }
    shares = {
        name: compute_invoice_shares(version, calendar)
        for name, version in versions.items()
    }
    premium_types = ("written", "earned")
    amounts = {
        f"{premium_type}_{version}": total(
            f"{premium_type}_premium", F.col("version") == version
        )
        for premium_type in premium_types
        for version in versions
    }
    change_conditions = [
        f"abs(round({premium_type}_current - {premium_type}_closed, 6)) > 0.01"
        for premium_type in premium_types
    ]
    adjustments = (
        allocate_by_month(union_tables(shares, "version"), calendar, PREMIUMS)
        .where(F.col("month") <= calendar.index(closing_month))
        .groupBy(*INVOICE_KEY, "month")
        .agg(*alias_expressions(amounts))
        .where(any_of(change_conditions))
        .join(
            affected_invoices.select(*INVOICE_KEY, "cause").distinct(),
            list(INVOICE_KEY),
        )
    )
    return label_months(
        adjustments.select(*INVOICE_KEY, "month", "cause", *amounts), calendar
    )


def aggregate_ledger_by_month(postings: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute `premium_ledger` totals per `month` from period postings, without building the ledger.

    `written_rows` and `earned_rows` count the ledger's rows with a positive ratio.
    """
    has_invoice_number = F.isnotnull("invoice_number")
    aggregated = (
        postings.withColumn(
            "policy_number", F.when(has_invoice_number, postings["policy_number"])
        )
        .groupBy(*INVOICE_KEY, *TERMS)
        .agg(*totals(["invoice_rows", *RATIOS, *PREMIUMS]))
    )

    def count_ledger_rows(ratio_column: str) -> Column:
        """Count each numbered invoice once, and each source row under a null number separately."""
        invoice_rows = total("invoice_rows", F.col(ratio_column) > 0)
        return F.when(has_invoice_number, F.least(invoice_rows, F.lit(1))).otherwise(
            invoice_rows
        )

    counts = {
        f"{premium_type}_rows": count_ledger_rows(f"{premium_type}_ratio")
        for premium_type in ("written", "earned")
    }
    return (
        allocate_by_month(aggregated, calendar, [*RATIOS, *PREMIUMS])
        .groupBy(*INVOICE_KEY, "month")
        .agg(*alias_expressions(counts), *totals(PREMIUMS))
        .groupBy("month")
        .agg(*totals([*counts, *PREMIUMS]))
    )


def compute_policy_exposure(postings: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute monthly exposure per policy period and policy from period postings."""
    exposures = add_exposure(postings.where("policy_period_id IS NOT NULL"))
    monthly = compute_monthly_totals(
        exposures, calendar, ["policy_period_id", "policy_number"], EXPOSURES
    )
    return label_months(monthly, calendar)


def _add_terms_and_weights(invoices: DataFrame, calendar: Calendar) -> DataFrame:
    """Derive each row's `TERMS` and the fractions written and earned within the calendar."""
    df = invoices.select(
        *INVOICE_KEY,
        "policy_period_id",
        F.col("policy_period_effective_date").alias("cover_start"),
        F.expr(_COVER_END).alias("cover_end"),
        calendar.month_of("policy_period_bound_date").alias("bound_month"),
        PREMIUM,
        F.col(PREMIUM).cast("double").alias("premium"),
        holds("is_cancellation").alias("is_cancellation"),
        holds("is_cancellation OR policy_period_cancellation_date IS NOT NULL").alias(
            "cancelled"
        ),
    )
    weights = {
        "written_weight": holds(calendar.holds(F.col("bound_month"))).cast("double"),
        "earned_weight": F.expr(f"cover_days / greatest({_DURATION}, 1)"),
    }
    return df.withColumn("cover_days", _cover_days(calendar)).withColumns(weights)


def _cover_days(calendar: Calendar) -> Column:
    """Count cover days in the calendar. Covers of up to one day count one per overlapping month."""
    duration = F.expr(_DURATION)
    first_month, last_month = overlapping_month_range(
        "cover_start", "cover_end", calendar
    )
    clipped_days = F.datediff(
        F.least("cover_end", F.lit(calendar.stop)),
        F.greatest("cover_start", F.lit(calendar.begin)),
    )
    return F.greatest(
        F.lit(0),
        F.when(duration > 1, clipped_days).when(
            duration >= 0, last_month - first_month + 1
        ),
    )
