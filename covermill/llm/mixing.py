"""Fit sampling rates that give a corpus a target domain mixture under probabilistic membership.

All per-document operations use built-in DataFrame functions.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covermill.llm.domains import DomainClassifier
from covermill.llm.frames import enrich_from_lookup, deterministic_rand
from covermill.workspace import stage

_log = logging.getLogger(__name__)

# Some of a domain's tokens are in documents dominated by other domains, so not all are usable.
_USABLE_SUPPLY_FRACTION = 0.95
_STEPS_PER_STAGE = 6
_STRIDES = (1, 4, 16)


def plan_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = 4.0,
    seed: int = 0,
    token_counts: DataFrame | None = None,
) -> DataFrame:
    """Return a sampling plan with tokens, posteriors (a map by domain), rate and copies per doc_id.

    Rates lie between 0 and `max_rate` and are fitted so that each domain's expected token count,
    sum(rate * tokens * posterior), matches its share of `total_tokens`. The total defaults to the
    corpus size, reduced if a domain has too few tokens. An infeasible target is approximated as
    closely as possible and logs a warning. Copies are the rate after stochastic rounding, using a
    random value derived from the doc_id.

    Tokens are counted as words unless `token_counts` provides (doc_id, tokens) rows from a
    tokenizer. In that case a document's count is the sum of its rows, or 0 if it has none.

    Weights are normalized to sum to 1 over the classifier's domains, and missing weights default to
    0. If no domain has a weight, such as when there are no labels, the mixture is unchanged. Null
    and empty texts have no tokens but still get a rate. Rows that share a doc_id, including null,
    are treated as one document. Other columns are ignored, and empty input returns no rows.
    """
    if max_rate <= 0 or any(weight < 0 for weight in weights.values()):
        raise ValueError("Weights can't be negative, and max_rate must be positive")
    memberships = classifier.memberships(docs)
    if token_counts is not None:
        doc_tokens = token_counts.groupBy("doc_id").agg(F.sum("tokens").alias("tokens"))
        joined = memberships.drop("tokens").join(doc_tokens, "doc_id", "left")
        memberships = joined.fillna(0, ["tokens"]).select(memberships.columns)
    memberships = stage(memberships)
    shares = np.array([weights.get(domain, 0) for domain in classifier.domains], float)
    if shares.any():
        with_rates = fit_sampling_rates(
            memberships, shares / shares.sum(), total_tokens, max_rate
        )
    else:
        with_rates = memberships.withColumn("rate", F.lit(min(1.0, float(max_rate))))
    domain_names = F.lit(list(classifier.domains)).cast("array<string>")
    return with_rates.withColumns(
        {
            "posteriors": F.map_from_arrays(domain_names, "posteriors"),
            "copies": F.floor(
                F.col("rate") + deterministic_rand("doc_id", "mixture", seed)
            ).cast("int"),
        }
    )


def fit_sampling_rates(
    memberships: DataFrame,
    shares: np.ndarray,
    total_tokens: float | None,
    max_rate: float,
    tolerance: float = 1e-4,
    max_steps: int = 100,
) -> DataFrame:
    """Add a `rate` to rows of tokens and posteriors, fitted by projected-gradient least squares.

    The loss is the sum of each domain's squared error divided by its token supply, so small domains
    converge as fast as large ones. Rates are initialized uniformly. Each step applies a gradient
    update to every document's rate and clips it to [0, `max_rate`]. A step size of 1 always reduces
    the loss; the same aggregation also evaluates larger step sizes and a gradient preconditioned
    for domain overlap, and the best candidate is used. Only a few values per domain are collected
    to the driver.

    Stops when every domain's error is within `tolerance` as a fraction of the total, or when the
    loss plateaus.
    """
    num_domains = len(shares)
    posteriors = [F.col("posteriors")[i] for i in range(num_domains)]
    overlap = _sum_weighted_tokens(
        memberships, [a * b for a in posteriors for b in posteriors]
    )
    overlap = overlap.reshape(num_domains, num_domains)
    supply = overlap.sum(axis=1)
    if not supply.any():
        return memberships.withColumn("rate", F.lit(min(1.0, float(max_rate))))
    if total_tokens is None:
        min_supply_ratio = (supply[shares > 0] / shares[shares > 0]).min()
        total_tokens = min(
            supply.sum(), _USABLE_SUPPLY_FRACTION * max_rate * min_supply_ratio
        )
    inverse_supply = np.linalg.pinv(np.diag(supply))
    inverse_overlap = np.linalg.pinv(overlap + 0.01 * np.diag(supply))

    initial_rate = round(float(min(max_rate, total_tokens / supply.sum())), 9)
    with_rates = memberships.withColumn("rate", F.lit(initial_rate))
    targets = shares * total_tokens
    errors = initial_rate * supply - targets
    for step in range(1, max_steps + 1):
        if np.abs(errors).max() <= tolerance * total_tokens:
            return with_rates
        if step % _STEPS_PER_STAGE == 0:
            with_rates = stage(with_rates)
        trial_rates = [
            _compute_projected_rate(step_size * preconditioner @ errors, max_rate)
            for preconditioner in (inverse_supply, inverse_overlap)
            for step_size in _STRIDES
        ]
        totals = _sum_weighted_tokens(
            with_rates, [rate * p for rate in trial_rates for p in posteriors]
        )
        trial_errors = totals.reshape(len(trial_rates), num_domains) - targets
        losses = (trial_errors @ inverse_supply * trial_errors).sum(axis=1)
        if losses.min() > 0.995 * (errors @ inverse_supply @ errors):
            break
        with_rates, errors = (
            with_rates.withColumn("rate", trial_rates[losses.argmin()]),
            trial_errors[losses.argmin()],
        )
    _log.warning("The domains miss their targets by %s tokens", errors.round().tolist())
    return with_rates


def sample_mixture(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of `docs` by its planned number of copies, preserving all columns.

    Rows whose doc_id is null or missing from the plan are dropped.
    """
    packed = docs.select("doc_id", F.struct("*").alias("doc"))
    with_copies = enrich_from_lookup(
        packed,
        plan.select("doc_id", "copies"),
        {"doc_id": F.col("doc_id")},
        lambda plan_row: {"copies": plan_row["copies"]},
    )
    return with_copies.select(
        "doc", F.explode(F.array_repeat(F.lit(0), "copies"))
    ).select("doc.*")


def build_mixture_report(plan: DataFrame) -> DataFrame:
    """Return the corpus, expected and actually sampled token counts for each domain."""
    return (
        plan.select(
            "tokens", "rate", "copies", F.explode("posteriors").alias("domain", "share")
        )
        .groupBy("domain")
        .agg(
            F.expr("sum(tokens * share) AS corpus_tokens"),
            F.expr("sum(tokens * share * rate) AS expected_tokens"),
            F.expr("sum(tokens * share * copies) AS drawn_tokens"),
        )
    )


def _compute_projected_rate(domain_updates: np.ndarray, max_rate: float) -> Column:
    """Subtract the posterior-weighted domain updates from the rate and clip to [0, `max_rate`]."""
    # Round away floating-point noise from task aggregation order so reruns give the same rates.
    terms = (
        f"posteriors[{i}] * {update:.9f}D" for i, update in enumerate(domain_updates)
    )
    updated_rate = F.expr(f"greatest(rate - ({' + '.join(terms)}), 0D)")
    return F.least(updated_rate, F.lit(float(max_rate)))


def _sum_weighted_tokens(
    memberships: DataFrame, factors: Sequence[Column]
) -> np.ndarray:
    sums = [
        F.coalesce(F.sum(F.col("tokens") * factor), F.lit(0.0)) for factor in factors
    ]
    return np.array(memberships.agg(F.array(*sums)).first()[0])
