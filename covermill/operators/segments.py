"""Flags for segmenting quotes in reports by risk profile, score, age and insurance history."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from covermill.functions.columns import Expression
from covermill.functions.conditions import add_flags

PROFILES = ("Young Driver", "Standard", "No Previous Insurance")

# A reinsurer segment's label starts with one of these codes followed by a dot. Young drivers are
# split by their driving-school score: good (1a), bad (1b) or missing (2).
SEGMENT_CODES = ("1a", "1b", "2", "3", "3b", "4")

_ALCOHOL = (
    "array_contains(previous_license_cancellations_suspensions.reason, 'Alcohol')"
)

# Termination reasons from previous insurers that classify a risk as aggravated.
_TERMINATIONS = {
    "non_payment": "'Non Payment'",
    "ended_claims": "'Claims'",
    "ended_false": "'False Declaration'",
    "ended_suspension": "'Driving License Suspension'",
    "ended_cancellation": "'Driving License Cancellation'",
}

SEGMENT_FLAGS: Mapping[str, Expression] = {
    "young": "policy_risk_profile = 'Young Driver'",
    "standard": "policy_risk_profile = 'Standard'",
    "no_history": "policy_risk_profile = 'No Previous Insurance'",
    "alcohol": _ALCOHOL,
    **{
        flag: f"array_contains(previous_terminations.reason, {reason})"
        for flag, reason in _TERMINATIONS.items()
    },
    "aggravated": (
        f"md_crm_coefficient > 1 OR {_ALCOHOL} OR exists(previous_terminations.reason,"
        f" reason -> reason IN ({', '.join(_TERMINATIONS.values())}))"
    ),
    "crm_50": "md_crm_coefficient = 0.5",
    "age_18_21": "driver_age >= 18 AND driver_age <= 21",
    "under_25": "driver_age < 25",
    "from_25": "driver_age >= 25",
    "good_score": "startswith(reinsurer_segment, '1a.')",
    "bad_score": "startswith(reinsurer_segment, '1b.')",
    "unscored_under_21": "startswith(reinsurer_segment, '2.') AND driver_age < 21",
    "unscored_21_24": "startswith(reinsurer_segment, '2.') AND driver_age BETWEEN 21 AND 24",
    "unscored_from_25": "startswith(reinsurer_segment, '2.') AND driver_age >= 25",
    "short_history": "months_insured < 9",
    "long_history": "months_insured >= 9",
    "history_0_35": "months_insured >= 0 AND months_insured <= 35",
    "gap_under_7": "days_uninsured < 7",
    "gap_under_30": "days_uninsured < 30",
}


def segment_flags(
    quotes: DataFrame, spec: Mapping[str, Expression] = SEGMENT_FLAGS
) -> DataFrame:
    """Add segment flags to the output of `enrich_quotes`. Flags are not mutually exclusive."""
    return add_flags(quotes, spec)
