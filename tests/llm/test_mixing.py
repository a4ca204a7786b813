"""Tests for domain posteriors and mixture sampling rates. All texts and labels are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from covermill.llm import queries
from covermill.llm.domains import DomainClassifier
from covermill.llm.mixing import (
    sample_mixture,
    fit_sampling_rates,
    build_mixture_report,
    plan_mixture,
)
from covermill.llm.tables import read_corpus
from covermill.operators.reshape import create_literal_df
from tests.llm.support import (
    documents,
    has_clashing_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    collect_as_dict,
    data_folder,
    get_final_plan,
    collect_sorted_rows,
)

LABELS_SCHEMA = "doc_id long, domain string"
RNG = random.Random(1)
DOMAINS = RNG.choices(["en", "es", "fr"], [6, 1, 3], k=1500)
TEXTS = [generate_text(RNG, RNG.randint(10, 90), domain) for domain in DOMAINS]
UNIFORM_WEIGHTS = {"en": 1, "es": 1, "fr": 1}


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, enumerate(TEXTS))


@pytest.fixture(scope="module")
def classifier(spark, docs):
    edge_case_rows = [
        (None, "en"),
        (3, None),
        (10**9, "unseen"),
        (0, "zz"),
        (1, DOMAINS[1]),
    ]
    labels_df = create_literal_df(
        spark, [*enumerate(DOMAINS[:900]), *edge_case_rows], LABELS_SCHEMA
    )
    return DomainClassifier.fit(docs, labels_df)


def fitted(spark, tokens, posteriors, target_shares, total_tokens, max_rate):
    rows = zip(range(len(tokens)), tokens.tolist(), posteriors.tolist(), strict=True)
    memberships_df = create_literal_df(
        spark, rows, "doc_id long, tokens long, posteriors array<double>"
    )
    rates_df = fit_sampling_rates(
        memberships_df.coalesce(2), np.array(target_shares), total_tokens, max_rate
    )
    return np.array(
        [rate for _, rate in collect_sorted_rows(rates_df, "doc_id", "rate")]
    )


def test_unlabelled_documents_get_accurate_posteriors_without_python_udfs(
    docs, classifier
):
    memberships_df = classifier.memberships(docs)
    assert classifier.domains == ("en", "es", "fr")
    assert not re.search(
        "Python|Pandas|Arrow|RDD|NestedLoop", get_final_plan(memberships_df)
    )
    rows = sorted(memberships_df.collect())[900:]
    assert [row.tokens for row in rows] == [len(text.split()) for text in TEXTS[900:]]
    posteriors = np.array([row.posteriors for row in rows])
    one_hot_labels = np.array(DOMAINS[900:])[:, None] == np.array(classifier.domains)
    assert posteriors.sum(axis=1) == pytest.approx(1)
    assert (posteriors.argmax(axis=1) == one_hot_labels.argmax(axis=1)).mean() > 0.95
    assert posteriors.mean(axis=0) == pytest.approx(
        one_hot_labels.mean(axis=0), abs=0.02
    )


def test_expected_and_sampled_token_counts_match_targets(docs, classifier):
    plan = plan_mixture(
        docs, classifier, UNIFORM_WEIGHTS | {"absent": 5}, total_tokens=45_000
    )
    report = build_mixture_report(plan).collect()
    assert [row.expected_tokens for row in report] == pytest.approx(
        [15_000] * 3, rel=0.001
    )
    sampled_tokens = Counter()
    for doc_id, text in sample_mixture(docs, plan).collect():
        sampled_tokens[DOMAINS[doc_id]] += len(text.split())
    assert list(sampled_tokens.values()) == pytest.approx([15_000] * 3, rel=0.12)


def test_bounded_rates_match_targets_under_very_soft_membership(spark):
    rng = np.random.default_rng(2)
    tokens = rng.integers(0, 500, 400)
    posteriors = rng.dirichlet([1, 0.5, 0.3], 400)
    target_shares = [0.35, 0.35, 0.3]
    total_tokens = tokens.sum() * 0.45
    rates = fitted(spark, tokens, posteriors, target_shares, total_tokens, max_rate=1)
    assert 0 <= rates.min() < 0.02 and rates.max() == 1
    assert (rates * tokens) @ posteriors / total_tokens == pytest.approx(
        target_shares, abs=2e-4
    )


def test_rate_is_clipped_to_zero_when_exact_solution_is_negative(spark):
    tokens = np.array([100, 100])
    posteriors = np.array([[0.9, 0.1], [0.2, 0.8]])
    in_domain_rate, out_of_domain_rate = fitted(
        spark, tokens, posteriors, [1, 0], 100, 2
    )
    least_squares = (0.9 / 1.1) / (0.9**2 / 1.1 + 0.1**2 / 0.9)
    assert (in_domain_rate, out_of_domain_rate) == (
        pytest.approx(least_squares, abs=0.01),
        0,
    )


def test_infeasible_target_is_approximated_and_logged(spark, caplog):
    tokens = np.array([100, 100, 10])
    posteriors = np.array([[1.0, 0], [1, 0], [0, 1]])
    assert fitted(spark, tokens, posteriors, [0.5, 0.5], 200, 2) == pytest.approx(
        [0.5, 0.5, 2], abs=1e-3
    )
    assert "miss their targets" in caplog.text


def test_sample_corpus_mixture_matches_projected_gradient_reference(spark):
    folder = data_folder("sf0.1")
    plan = sorted(queries.domain_mixture(spark, folder).collect())
    docs = sorted(
        read_corpus(spark, folder, "documents").select("doc_id", "text").collect()
    )
    tokens = np.array([len((text or "").encode().split()) for _, text in docs])
    assert [(row.doc_id, row.tokens) for row in plan] == [
        *zip(dict(docs), tokens, strict=True)
    ]

    posteriors = np.array(
        [[row.posteriors[name] for name in queries.TARGET_MIX] for row in plan]
    )
    rates = np.array([row.rate for row in plan])
    available_tokens = tokens @ posteriors
    targets = np.array([*queries.TARGET_MIX.values()]) * tokens.sum()
    reference_rates = np.ones(len(plan))
    for _ in range(2000):
        errors = (reference_rates * tokens) @ posteriors - targets
        reference_rates = (
            reference_rates - posteriors @ (errors / available_tokens)
        ).clip(0, 4)
    assert (rates * tokens) @ posteriors == pytest.approx(
        targets, abs=2e-4 * tokens.sum()
    )
    assert np.abs(rates - reference_rates).mean() < 0.01
    assert sum(row.copies for row in plan) == pytest.approx(rates.sum(), rel=0.02)


def test_classifier_retains_all_marker_terms(spark):
    texts = [
        " ".join(f"{prefix}{number}" for number in range(12_000)) for prefix in "ab"
    ] * 60
    labels_df = create_literal_df(
        spark, [(n, text[0]) for n, text in enumerate(texts)], LABELS_SCHEMA
    )
    model = DomainClassifier.fit(documents(spark, enumerate(texts)), labels_df)
    assert model.markers.count() == 24_000


def test_mixture_meets_targets_with_custom_token_counts(docs, classifier):
    token_counts_df = docs.selectExpr(
        "doc_id", "explode(array(length(text), 1)) AS tokens"
    )
    plan = plan_mixture(
        docs,
        classifier,
        UNIFORM_WEIGHTS,
        total_tokens=300_000,
        token_counts=token_counts_df,
    )
    assert collect_as_dict(plan, "doc_id", "tokens") == {
        n: len(text) + 1 for n, text in enumerate(TEXTS)
    }
    expected_tokens = [
        row.expected_tokens for row in build_mixture_report(plan).collect()
    ]
    assert expected_tokens == pytest.approx([100_000] * 3, rel=0.001)


def test_handles_edge_case_documents(spark, classifier):
    long_text = generate_text(random.Random(3), 100_000, "es")
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, TEXTS[0]),
        (4, TEXTS[0]),
        (None, TEXTS[1]),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "tokens", "rate", "terms")
    plan = plan_mixture(docs, classifier, {"es": 1}, total_tokens=200_000)
    token_counts = {
        1: 0,
        2: 0,
        3: 100_000,
        4: 2 * len(TEXTS[0].split()),
        None: len(TEXTS[1].split()),
    }
    assert collect_as_dict(plan, "doc_id", "tokens") == token_counts
    copies = collect_as_dict(plan, "doc_id", "copies")
    sampled_rows = sample_mixture(docs, plan).collect()
    assert copies[3] == 2
    expected = {doc_id: copies[doc_id] * (1 + (doc_id == 4)) for doc_id in (1, 2, 3, 4)}
    assert Counter(row.doc_id for row in sampled_rows) == Counter(expected)
    assert all(map(has_clashing_columns, sampled_rows))


def test_handles_empty_corpus_and_empty_labels(spark, docs, classifier):
    assert plan_mixture(docs.limit(0), classifier, UNIFORM_WEIGHTS).collect() == []
    empty_classifier = DomainClassifier.fit(
        docs, create_literal_df(spark, [], LABELS_SCHEMA)
    )
    assert collect_sorted_rows(
        plan_mixture(docs, empty_classifier, UNIFORM_WEIGHTS), "rate", "copies"
    ) == [(1, 1)] * len(TEXTS)
