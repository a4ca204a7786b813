"""Tests for record linkage of quotes containing typos. All people and typos are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest

from covermill.operators import linkage
from covermill.operators.reshape import create_literal_df
from covermill.plans.quotes import jobs
from tests.support import (
    assert_same,
    collect_as_dict,
    read_published_csv,
    settings,
    capture_shuffles,
    table,
    write_tables,
)

CARS = [
    ("RENAULT", "CLIO"),
    ("RENAULT", "TWINGO"),
    ("CITROEN", "C3"),
    ("CITROEN", "C4"),
]


def make_random_person(rng):
    """Generate a person with low-cardinality key fields, so many unrelated people are one typo apart."""

    def random_date(start_year, span_days):
        return date(start_year, 1, 1) + timedelta(rng.randrange(span_days))

    make, model = rng.choice(CARS)
    return {
        "md_birthdate": random_date(1980, 400),
        "vh_make": make,
        "vh_model": model,
        "md_postcode": str(75001 + rng.randrange(60)),
        "md_license_date": random_date(2000, 5000),
        "vh_circulation_date": random_date(2010, 3000),
        "vh_purchase_date": rng.choice([None, random_date(2020, 900)]),
        "vh_sra_code": f"{model}{rng.randrange(20)}",
        "ph_first_name": "Anonymous",
        "ph_email": "nobody@example.org",
    }


def mistyped(rng, quote):
    field = rng.choice(linkage.PROSPECT_KEY)
    value = quote[field]
    if field == "md_birthdate":
        return {**quote, field: value + timedelta(rng.choice([-1, 1]))}
    pos = rng.randrange(len(value) - 1)
    prefix = value[:pos]
    a = value[pos]
    b = value[pos + 1]
    suffix = value[pos + 2 :]
    return {
        **quote,
        field: prefix + rng.choice([b, a + a + b, "x" + b, b + a]) + suffix,
    }


def test_links_injected_typos_with_high_recall_and_precision(spark, tmp_path):
    rng, quotes, labels = random.Random(1), [], []
    for person_id in range(2000):
        original = make_random_person(rng)
        labels.append((len(quotes) + 1, person_id, None))
        quotes.append(original)
        if person_id % 4 == 0:
            overrides = (
                {"md_license_date": make_random_person(rng)["md_license_date"]}
                if person_id % 40
                else {}
            )
            labels.append((len(quotes) + 1, person_id, len(quotes)))
            quotes.append(
                mistyped(rng, original if person_id % 20 else {**original, **overrides})
            )
    labels_df = create_literal_df(
        spark, labels, "job_number long, true_person long, partner long"
    )
    people_df = jobs.publish_resolved_identities(
        table(spark, "submissions", *quotes), str(tmp_path), answers=labels_df
    )

    predicted = collect_as_dict(people_df, "job_number", "person_id")
    ground_truth = {row[0]: row[1] for row in labels}
    recall = np.mean(
        [
            predicted[quote_id] == predicted[match_id]
            for quote_id, _, match_id in labels
            if match_id
        ]
    )
    precision = np.mean(
        [
            ground_truth[quote_id] == ground_truth[cluster_id]
            for quote_id, cluster_id in predicted.items()
            if quote_id != cluster_id
        ]
    )
    assert recall > 0.95 and precision > 0.9
    (report,) = read_published_csv(spark, tmp_path / "linkage_quality")
    assert (float(report["recall"]), float(report["precision"])) == (recall, precision)
    clusters = defaultdict(list)
    for quote_id, cluster_id in predicted.items():
        clusters[cluster_id].append(quote_id)
    assert_same(
        people_df,
        [
            (quote_id, min(clusters[cluster_id]), len(clusters[cluster_id]))
            for quote_id, cluster_id in predicted.items()
        ],
    )


def test_expectation_maximisation_recovers_a_known_mixture(spark):
    rng = np.random.default_rng(2)
    comparison_fields = ["a", "b", "c"]
    match_probs = np.array([0.8, 0.15, 0.05])
    non_match_probs = np.array([0.05, 0.1, 0.85])
    levels = [
        rng.choice(3, (6000, 3), p=match_probs),
        rng.choice(3, (24_000, 3), p=non_match_probs),
    ]
    rows = [(1, *row) for row in np.vstack(levels).tolist()]
    pairs_df = create_literal_df(spark, rows, "slip int, a int, b int, c int")
    weights = linkage.fit_match_weights(
        pairs_df, comparison_fields, np.tile(non_match_probs, (3, 1))
    )
    assert weights.slips["vh_make"] == pytest.approx(np.log(1 / 4), abs=0.05)
    assert weights.facts["b"] == pytest.approx(
        np.log(match_probs / non_match_probs), abs=0.15
    )


def test_skewed_block_is_split_instead_of_cross_joined(spark):
    skewed_df = spark.range(20_000).selectExpr(
        "id AS node",
        "date'1990-01-01' AS md_birthdate",
        "'FIAT' AS vh_make",
        "'PANDA' AS vh_model",
        "left(md5(string(id div 2)), 12 + id % 2) AS md_postcode",
        "array('a', 'b') AS fact",
    )
    pairs_df = linkage.generate_candidate_pairs(skewed_df, ["fact"])
    assert_same(pairs_df, [(node, node + 1, 3, 0) for node in range(0, 20_000, 2)])


def test_handles_transitive_links_null_keys_and_placeholders(spark, tmp_path):
    base_quote = {
        **make_random_person(random.Random(3)),
        "md_birthdate": "1980-12-31",
        "md_postcode": "01230",
    }
    key_only_quote = {**base_quote, **dict.fromkeys(linkage.COMPARISON_FIELDS)}
    quotes = [
        {**base_quote, "md_birthdate": "1981-01-01", "md_postcode": "1230"},
        base_quote,
        key_only_quote,
        {**base_quote, "md_birthdate": "1981-01-01"},
        {**base_quote, "vh_make": f" {base_quote['vh_make'].lower()}"},
        {**base_quote, "vh_model": None},
        {**key_only_quote, "md_postcode": "01231"},
        {},
    ]
    people_df = jobs.identify_people(
        spark, write_tables(tmp_path, submissions=quotes), str(tmp_path)
    )
    assert_same(
        people_df, [*((n, 1, 5) for n in range(1, 6)), (6, 6, 1), (7, 7, 1), (8, 8, 1)]
    )


def test_empty_input_returns_no_people(spark):
    assert linkage.link_people(table(spark, "submissions"))[0].isEmpty()


def make_postcode_variants(spark):
    """Return 600 prospects whose keys differ only by postcode, and their expected candidate pairs."""
    prospects_df = spark.range(600).selectExpr(
        "id AS node",
        "date'1990-01-01' AS md_birthdate",
        "'FIAT' AS vh_make",
        "'PANDA' AS vh_model",
        "string(100 + id) AS md_postcode",
        "array(string(id % 2), string(id % 2)) AS fact",
    )
    postcodes = [str(100 + node) for node in range(600)]
    deletion_variants = [
        {code[:pos] + code[pos + 1 :] for pos in range(3)} for code in postcodes
    ]
    pairs = [
        (a, b)
        for a, b in combinations(range(600), 2)
        if deletion_variants[a] & deletion_variants[b]
    ]
    return prospects_df, [(a, b, 3, (a + b) % 2) for a, b in pairs]


def test_pairs_are_compared_without_being_shuffled(spark):
    prospects_df, expected = make_postcode_variants(spark)
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), capture_shuffles(spark) as shuffles:
        assert_same(linkage.generate_candidate_pairs(prospects_df, ["fact"]), expected)
    assert max(row_count for _, row_count in shuffles) <= 2 * 600 < len(expected) / 5


def test_splitting_oversized_block_emits_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(linkage, "_CROWD", 100)
    prospects_df, expected = make_postcode_variants(spark)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}):
        assert_same(linkage.generate_candidate_pairs(prospects_df, ["fact"]), expected)
