"""Claim frequency per unit of exposure, as a base rate times one relativity per risk factor."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covermill.errors import SchemaError
from covermill.functions.columns import complex_literal
from covermill.functions.numbers import totals
from covermill.operators.reshape import create_literal_df, melt_measures
from covermill.workspace import materialize

_SUM_COLUMNS = ("policies", "exposure", "claim_count")
_RELATIVITY_SCHEMA = (
    "factor string, factor_level string, policies bigint, exposure double, claim_count bigint,"
    " relativity double"
)


def rating_table(
    policies: DataFrame,
    factors: Sequence[str],
    ridge: float = 1.0,
    max_levels: int = 5000,
) -> DataFrame:
    """Fit a Poisson regression of `claim_count` on `factors`, with `earned_exposure` as the offset.

    Returns one row per factor and level (including null) with its totals and relativity, plus a
    "base" row with the overall totals and the base frequency. Policies without positive exposure
    are excluded, and relativities are null if there are no claims. The L2 penalty is `ridge` times
    half the sum of the squared coefficients.

    Policies are pre-aggregated into rating cells, one per combination of levels. Each Newton step
    runs one aggregation over the cells and solves a system with one equation per level, so more
    than `max_levels` levels raises `SchemaError`.
    """
    rating_cells = materialize(
        policies.where("earned_exposure > 0")
        .groupBy(*(F.col(name).cast("string").alias(name) for name in factors))
        .agg(
            F.count("*").alias("policies"),
            F.sum("earned_exposure").alias("exposure"),
            F.sum("claim_count").alias("claim_count"),
        )
    )
    level_totals = (
        melt_measures(
            rating_cells, _SUM_COLUMNS, factors, "factor", "factor_level", "string"
        )
        .groupBy("factor", "factor_level")
        .agg(*totals(_SUM_COLUMNS))
        .orderBy("factor", "factor_level")
        .take(max_levels + 1)
    )
    if len(level_totals) > max_levels:
        raise SchemaError(f"The factors have over {max_levels} levels; merge rare ones")
    all_levels = [
        ("base", None, *rating_cells.agg(*totals(_SUM_COLUMNS)).first()),
        *level_totals,
    ]
    *_, total_exposure, total_claims = all_levels[0]
    relativities = [None] * len(all_levels)
    if total_claims:
        level_keys = complex_literal(
            [level[:2] for level in all_levels], "array<array<string>>"
        )
        level_indices = (
            F.array_position(level_keys, F.array(F.lit(name), name)) - 1
            for name in factors
        )
        indexed_cells = rating_cells.withColumn(
            "places", F.array(F.lit(0), *level_indices).cast("array<int>")
        )
        observed = np.array([level[-1] for level in all_levels])
        initial_guess = np.append(
            math.log(total_claims / total_exposure), np.zeros(len(level_totals))
        )
        relativities = np.exp(
            _minimize(materialize(indexed_cells), observed, initial_guess, ridge)
        ).tolist()
    rows = (
        (*level, relativity)
        for level, relativity in zip(all_levels, relativities, strict=True)
    )
    return create_literal_df(policies.sparkSession, rows, _RELATIVITY_SCHEMA)


def _minimize(
    rating_cells: DataFrame,
    observed: np.ndarray,
    initial_guess: np.ndarray,
    ridge: float,
) -> np.ndarray:
    """Run Newton's method, damped so that no step changes a relativity by more than a factor of e."""
    coefficients = initial_guess.copy()
    penalty = np.diag([0.0] + [ridge] * (len(initial_guess) - 1))
    for _ in range(100):
        expected = _expected_claims(rating_cells, coefficients)
        gradient = expected.diagonal() - observed + penalty @ coefficients
        step = np.linalg.solve(expected + penalty, gradient)
        coefficients -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-7:
            break
    return coefficients


def _expected_claims(rating_cells: DataFrame, coefficients: np.ndarray) -> np.ndarray:
    """Return a matrix whose (i, j) entry is the expected claims of policies with levels i and j."""
    coefficient_array = complex_literal(coefficients.tolist(), "array<double>")
    log_rate = F.aggregate(
        "places", F.lit(0.0), lambda acc, index: acc + coefficient_array[index]
    )
    pair_totals = (
        rating_cells.withColumn("expected", F.col("exposure") * F.exp(log_rate))
        .withColumn("first", F.explode("places"))
        .withColumn("second", F.explode("places"))
        .groupBy("first", "second")
        .sum("expected")
    )
    expected = np.zeros((len(coefficients), len(coefficients)))
    for i, j, claims in pair_totals.collect():
        expected[i, j] = claims
    return expected
