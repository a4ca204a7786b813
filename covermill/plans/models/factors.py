"""Categorical risk factors used as scorecard features.

Only visitor-declared attributes are included. Statuses, prices, ranks and IDs would leak the label.
`width_bucket(x, 0, top, n)` creates n equal-width bins, plus an underflow and an overflow bin.
"""

from __future__ import annotations

from covermill.functions.bands import band
from covermill.functions.columns import Expression
from covermill.operators.features import CODED_FEATURES
from covermill.operators.market import MARKET_YEAR
from covermill.operators.quotes import RISK_BANDS
from covermill.operators.rules import Rulebook

FREQUENCY_FACTORS = (
    "policy_risk_profile",
    "package_name",
    "driver_band",
    "vehicle_band",
    "crm_band",
)


def footprint_factors(rulebook: Rulebook = Rulebook()) -> dict[str, Expression]:
    """Return factor expressions for quotes with segment and underwriting rule flags."""
    return {
        **{flag: flag for flag in (*rulebook.flags(), "aggravated", "alcohol")},
        **{
            name: band(value_expr, bands)
            for name, (value_expr, bands) in RISK_BANDS.items()
        },
        "profile": "policy_risk_profile",
        "known_vehicle": "groupe IS NOT NULL",
        "excluded": "excluded_driver OR excluded_vehicle OR excluded_area OR aggravated",
    }


def top5_factors(year: int = MARKET_YEAR) -> dict[str, Expression]:
    """Return factor expressions for positioned requests."""
    return {
        "cover": "cover",
        "segment": "segment",
        "usage": "usage_vehicule",
        "parking": "stationnement",
        "financing": "financement",
        "driver_age": "width_bucket(driver_age, 0, 80, 20)",
        "licence_years": f"width_bucket({year}L - annee_permis, 0, 30, 10)",
        "vehicle_age": f"width_bucket({year}L - annee_vehicule, 0, 33, 11)",
        "bonus": "width_bucket(auto_pri_his_bonus_taux, 1, 111, 11)",
        "months_insured": "width_bucket(auto_pri_his_assur_anteced, 0, 36, 4)",
        "claims": "width_bucket(nb_sinistres, 0, 3, 3)",
        "mileage": "width_bucket(km_annuel, 0, 30000, 6)",
        "dense_area": "substr(code_postal, 1, 2) IN ('13', '93', '98')",
    }


def price_factors() -> dict[str, Expression]:
    """Return factor expressions for the features shared by quotes and market requests."""
    return {
        **{name: name for name in CODED_FEATURES},
        "driver_age": "width_bucket(driver_age, 16, 80, 32)",
        "licence_years": "width_bucket(licence_years, 0, 20, 20)",
        "vehicle_age": "width_bucket(vehicle_age, 0, 33, 11)",
        "bonus": "width_bucket(crm, 46, 156, 22)",
        "months_insured": "width_bucket(months_insured, 0, 72, 8)",
        "claims": "width_bucket(n_claims, 0, 4, 4)",
        "mileage": "width_bucket(annual_km, 0, 40000, 8)",
    }


def conversion_factors() -> dict[str, Expression]:
    """Return non-price factor expressions for a quote's shared features, vehicle and channel."""
    return {
        "aggregator": "is_from_aggregator",
        "cover": "cover_code",
        "driver_age": "width_bucket(driver_age, 20, 70, 5)",
        "vehicle_age": "width_bucket(vehicle_age, 0, 20, 4)",
        "vehicle_group": "width_bucket(groupe, 24, 36, 3)",
        "claims": "n_claims > 0",
    }
