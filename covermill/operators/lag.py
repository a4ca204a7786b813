"""Model conversion lag and estimate which quotes are too recent to have converted.

The number of days between a converting prospect's first and last quote is modelled by Poisson
regression on two flags. Spark aggregates the prospects into sufficient statistics per flag
combination. These determine the likelihood exactly, so fitting takes a single pass over the data
instead of one per solver iteration.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass
from datetime import date
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from covermill.functions.columns import complex_literal
from covermill.operators.prospects import summarize_prospects
from covermill.operators.reshape import create_literal_df

FEATURES = ("not_yet_bought", "anonymous")

# Maps each conversion outcome to the flag column that indicates it.
OUTCOMES: Mapping[str, str] = {"bound": "bound", "lead": "named"}

_MIN_TAIL_PROBABILITY = 1e-9


@dataclass(frozen=True)
class LagModel:
    """Log-linear model of the expected lag in days. Coefficients are None if no lag is positive."""

    outcome: str
    prospects: int
    intercept: float | None = None
    coef_not_yet_bought: float | None = None
    coef_anonymous: float | None = None
    deviance_explained: float | None = None

    def expected_days(self, not_yet_bought: bool, anonymous: bool) -> float:
        """Return the mean lag in days for the given feature values."""
        feature_effect = (
            self.coef_not_yet_bought * not_yet_bought + self.coef_anonymous * anonymous
        )
        return math.exp(self.intercept + feature_effect)


def compute_conversion_lags(quotes: DataFrame) -> DataFrame:
    """Return `summarize_prospects` for prospects with a dated quote, plus their `lag` in days."""
    dated_prospects = summarize_prospects(quotes).where("first_day IS NOT NULL")
    return dated_prospects.withColumn("lag", F.datediff("last_day", "first_day"))


def fit_conversion_lag(quotes: DataFrame, alpha: float = 1.0) -> dict[str, LagModel]:
    """Fit one model per outcome, minimizing the mean Poisson loss plus a ridge penalty.

    The penalty is `alpha` times half the sum of the squared slopes.
    """
    group_stats = (
        compute_conversion_lags(quotes)
        .groupBy(*FEATURES, *OUTCOMES.values())
        .agg(
            F.count("*").alias("prospects"),
            F.sum("lag").alias("days"),
            F.expr("sum(if(lag > 0, lag * ln(lag), 0D))").alias("days_log_days"),
            F.min("lag").alias("shortest"),
            F.max("lag").alias("longest"),
        )
        .collect()
    )
    # Four flags give at most 16 groups. Sort them so floating-point results are deterministic.
    return {
        outcome: _fit_lag_model(
            outcome, [row for row in sorted(group_stats) if row[flag]], alpha
        )
        for outcome, flag in OUTCOMES.items()
    }


def build_coefficient_table(
    spark: SparkSession, models: Sequence[LagModel]
) -> DataFrame:
    """Build a DataFrame with one row per model. Restore a model with `LagModel(**row.asDict())`."""
    schema = (
        "outcome string, prospects bigint, intercept double, coef_not_yet_bought double,"
        " coef_anonymous double, deviance_explained double"
    )
    return create_literal_df(spark, map(astuple, models), schema)


def pending_conversion(quotes: DataFrame, model: LagModel, as_of: date) -> DataFrame:
    """Add `age_days`, `expected_days` and the `probability` that a quote's lag exceeds its age.

    Subtract the sum of the probabilities from the denominator of a conversion rate; it is not a
    forecast of policies. Converted and undated quotes score 0. There are only four distinct means,
    so their tail probabilities are precomputed and looked up per quote.
    """
    age_days = F.datediff(F.lit(as_of), "quote_day")
    expected_days = F.lit(None).cast("double")
    probability = F.lit(0.0)
    if model.intercept is not None:
        means = [
            model.expected_days(*flags) for flags in product((False, True), repeat=2)
        ]
        tails = complex_literal(
            [poisson_tail(mean).tolist() for mean in means], "array<array<double>>"
        )
        group_idx = F.expr("2 * int(not_yet_bought) + int(anonymous)")
        expected_days = F.get(F.lit(means), group_idx)
        probability = (
            F.when(F.col(OUTCOMES[model.outcome]), 0.0)
            .when(age_days < 0, 1.0)
            .otherwise(
                F.coalesce(F.get(F.get(tails, group_idx), age_days), probability)
            )
        )
    return quotes.withColumns(
        {
            "age_days": age_days,
            "expected_days": expected_days,
            "probability": probability,
        }
    )


def poisson_tail(mean: float) -> np.ndarray:
    """Return the Poisson survival function P(X > n) for n = 0, 1, 2, ... until it is negligible.

    Summing from the upper tail avoids the precision loss of 1 - CDF for small probabilities.
    """
    counts = range(1, math.ceil(mean + 12 * math.sqrt(mean)) + 40)
    pmf = np.exp(
        [count * math.log(mean) - mean - math.lgamma(count + 1) for count in counts]
    )
    tail = np.minimum(np.cumsum(pmf[::-1])[::-1], 1.0)
    return tail[tail >= _MIN_TAIL_PROBABILITY]


def _fit_lag_model(outcome: str, group_stats: Sequence[Row], alpha: float) -> LagModel:
    prospect_counts = np.array([row["prospects"] for row in group_stats], dtype=float)
    lag_sums = np.array([row["days"] for row in group_stats], dtype=float)
    num_prospects = int(prospect_counts.sum())
    if not lag_sums.any():
        return LagModel(outcome, num_prospects)

    design = np.array(
        [[1, *(row[name] for name in FEATURES)] for row in group_stats], dtype=float
    )
    coefs = _minimize(
        design, prospect_counts / num_prospects, lag_sums / num_prospects, alpha
    )

    def deviance(means: np.ndarray | float) -> float:
        saturated = sum(row["days_log_days"] for row in group_stats)
        return 2 * float(
            saturated
            - np.sum(lag_sums * np.log(means) + lag_sums - prospect_counts * means)
        )

    has_variance = min(row["shortest"] for row in group_stats) < max(
        row["longest"] for row in group_stats
    )
    model_deviance = deviance(np.exp(design @ coefs))
    null_deviance = deviance(lag_sums.sum() / num_prospects)
    return LagModel(
        outcome,
        num_prospects,
        *coefs.tolist(),
        1 - model_deviance / null_deviance if has_variance else None,
    )


def _minimize(
    design: np.ndarray,
    group_weights: np.ndarray,
    weighted_lags: np.ndarray,
    alpha: float,
) -> np.ndarray:
    """Minimize the loss with damped Newton steps, each changing a mean by at most a factor of e."""
    penalty = np.diag([0.0] + [alpha] * (design.shape[1] - 1))
    coefs = np.zeros(design.shape[1])
    coefs[0] = math.log(weighted_lags.sum())
    for _ in range(200):
        expected = group_weights * np.exp(design @ coefs)
        gradient = design.T @ (expected - weighted_lags) + penalty @ coefs
        step = np.linalg.pinv((design.T * expected) @ design + penalty) @ gradient
        coefs -= step / max(1.0, np.abs(design @ step).max())
        if np.abs(step).max() < 1e-12:
            break
    return coefs
