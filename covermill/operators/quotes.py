"""Quote-level features: date, funnel stage, ages, history, vehicle attributes and risk bands.

Each step adds columns derived only from source columns, so it is idempotent, and Spark prunes
any columns that a report doesn't use.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covermill.functions.bands import Bands, band
from covermill.functions.conditions import add_flags
from covermill.functions.dates import whole_years_between, years_between
from covermill.functions.numbers import ratio
from covermill.operators.joins import lookup_join
from covermill.operators.policies import IS_BOUND

QUOTE_DAY = "date(submission_created_at)"

# Reports treat an unknown channel as organic; extracts keep it as a separate category.
CHANNEL = "if(is_from_aggregator, 'aggregator', 'organic')"
RECORDED_CHANNELS = {
    "aggregator": "is_from_aggregator = true",
    "organic": "is_from_aggregator = false",
    "unknown": "is_from_aggregator IS NULL",
}

# Comparison sites send "anonymous" as the first name until the visitor agrees to be contacted.
FUNNEL_FLAGS = {
    "called": "carrier_quote_id IS NOT NULL",
    "viewed": "has_formulas",
    "bound": IS_BOUND,
    "contract": "bind_date IS NOT NULL",
    "aggregator": "is_from_aggregator",
    "anonymous": "contains(ph_first_name, 'anonymous')",
    "named": "NOT contains(ph_first_name, 'anonymous')",
    "is_lead": "is_from_aggregator AND NOT contains(ph_first_name, 'anonymous')",
    "not_yet_bought": "datediff(vh_purchase_date, quote_day) > 5",
}

AGES = {
    "driver_age": "md_birthdate",
    "licence_years": "md_license_date",
    "vehicle_age": "vh_circulation_date",
}

HISTORY_COUNTS = {
    "n_claims": "previous_claims",
    "n_insurers": "previous_insurers",
    "n_terminations": "previous_terminations",
    "n_licence_losses": "previous_license_cancellations_suspensions",
}

VEHICLE_ATTRIBUTES = ("groupe", "classe", "vitesse_maxi", "weight_ratio")

# Maps each reporting band to the column it buckets and its labels, keyed by lower bound.
RISK_BANDS: Mapping[str, tuple[str, Bands]] = {
    "driver_band": (
        "driver_age",
        {
            17.999: "18-21 ans",
            21.999: "22-30 ans",
            30.999: "31-50 ans",
            50.999: ">50 ans",
        },
    ),
    "vehicle_band": (
        "vehicle_age",
        {
            0: "0-5 ans",
            5.999: "6-10 ans",
            10.999: "11-15 ans",
            15.999: "16-20 ans",
            20.999: ">20 ans",
        },
    ),
    "licence_band": (
        "licence_years",
        {
            0: "0-1 ans",
            1.999: "2-3 ans",
            3.999: "4-5 ans",
            5.999: "6-10 ans",
            10.999: "11-13 ans",
            13.999: "14-20 ans",
            20.999: "21-30 ans",
            30.999: "31-40 ans",
            40.999: "41-50 ans",
            50.999: ">50 ans",
        },
    ),
    "claims_band": ("n_claims", {0: "0", 1: "1", 2: "2+"}),
    "crm_band": (
        "md_crm_coefficient",
        {
            0: "0.5",
            0.51: "0.51-0.6",
            0.61: "0.61-0.7",
            0.71: "0.71-0.8",
            0.81: "0.81-0.9",
            0.91: "0.91-0.99",
            1: "1",
            1.01: "1+",
        },
    ),
}


def add_funnel_flags(submissions: DataFrame) -> DataFrame:
    """Add `quote_day`, `channel` and the non-null `FUNNEL_FLAGS` columns."""
    quotes = submissions.withColumns(
        {"quote_day": F.expr(QUOTE_DAY), "channel": F.expr(CHANNEL)}
    )
    return add_flags(quotes, FUNNEL_FLAGS)


def derive_ages(submissions: DataFrame, floor: bool = False) -> DataFrame:
    """Add the `AGES` in years and `days_uninsured`, as of the requested cover start date."""
    age_fn = whole_years_between if floor else years_between
    ages = {name: age_fn(date_col, "period_start") for name, date_col in AGES.items()}
    days_uninsured = F.datediff("period_start", "vh_insurance_end_date")
    return submissions.withColumns({**ages, "days_uninsured": days_uninsured})


def add_history_counts(submissions: DataFrame) -> DataFrame:
    """Add the size of each history array and the total `months_insured`, without exploding."""
    counts = {
        name: F.array_size(array_col) for name, array_col in HISTORY_COUNTS.items()
    }
    counts["months_insured"] = F.expr(
        "aggregate(previous_insurers.months_insured, 0L, (sum, months) -> sum + nvl(months, 0))"
    )
    return submissions.withColumns(
        {name: F.coalesce(n, F.lit(0)) for name, n in counts.items()}
    )


def add_vehicle_features(vehicles: DataFrame) -> DataFrame:
    """Add `weight_ratio` in kilograms per horsepower. Lower values mean higher performance."""
    return vehicles.withColumn("weight_ratio", ratio("poids_a_sec", "puissance_din_cv"))


def enrich_quotes(submissions: DataFrame) -> DataFrame:
    """Add funnel flags, ages in whole years and history totals to each quote."""
    return add_history_counts(derive_ages(add_funnel_flags(submissions), floor=True))


def quotation_base(submissions: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Apply `enrich_quotes` and join the `VEHICLE_ATTRIBUTES` from the vehicle catalogue."""
    catalogue = add_vehicle_features(vehicles).select(
        "sra_identifiant", *VEHICLE_ATTRIBUTES
    )
    quotes = enrich_quotes(submissions.drop(*VEHICLE_ATTRIBUTES))
    return lookup_join(quotes, catalogue, {"vh_sra_code": "sra_identifiant"})


def risk_bands(
    submissions: DataFrame, bands: Mapping[str, tuple[str, Bands]] = RISK_BANDS
) -> DataFrame:
    """Add a label column for each reporting band. Ages are bucketed on fractional years."""
    labels = {name: band(column, bounds) for name, (column, bounds) in bands.items()}
    return add_history_counts(derive_ages(submissions)).withColumns(labels)


def filter_as_of(submissions: DataFrame, as_of: date) -> DataFrame:
    """Drop quotes created after `as_of`. Quotes with a null creation timestamp are kept."""
    return submissions.where(
        F.isnull("submission_created_at") | (F.expr(QUOTE_DAY) <= as_of)
    )


def filter_created_on(submissions: DataFrame, *days: date) -> DataFrame:
    """Keep quotes created on any of `days`. Spark rewrites each predicate as a timestamp range."""
    return submissions.where(
        reduce(operator.or_, (F.expr(QUOTE_DAY) == day for day in days))
    )


def filter_scope(
    submissions: DataFrame,
    channel: str | None = None,
    campaign: str | None = None,
    status: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Keep quotes that match all given filters. `channel` must be in `RECORDED_CHANNELS`."""
    if channel is not None:
        if channel not in RECORDED_CHANNELS:
            raise ValueError(
                f"Unknown channel {channel!r}: use {', '.join(RECORDED_CHANNELS)}"
            )
        submissions = submissions.where(RECORDED_CHANNELS[channel])
    for column, value in (
        ("utm_campaign", campaign),
        ("period_status", status),
        (QUOTE_DAY, day),
    ):
        if value is not None:
            submissions = submissions.where(F.expr(column) == value)
    return submissions
