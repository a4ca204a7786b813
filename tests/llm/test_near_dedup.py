"""Test BagMinHash and near-duplicate clustering against brute force, using synthetic texts."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from covermill.llm import linking, near_dedup
from covermill.llm.bagminhash import Multisets, bag_minhash, build_shingle_multisets
from covermill.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from covermill.workspace import stage
from tests.llm.support import (
    documents,
    has_clashing_columns,
    simulate_shuffle_loss,
    reference_connected_components,
    generate_text,
    generate_han_text,
    with_conflicting_columns,
)
from tests.support import assert_same, capture_broadcasts


def shingles(text):
    words = text.lower().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    )


def multiset_jaccard(first, second):
    return (first & second).total() / (first | second).total()


def as_bags(*counters):
    return Multisets(
        np.array([element for counter in counters for element in counter], np.uint64),
        np.array([count for counter in counters for count in counter.values()]),
        np.cumsum([0, *map(len, counters)]),
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ({1: 1}, {1: 10}),
        ({1: 5, 2: 7}, {1: 6, 2: 5}),
        ({1: 1000, 2: 1}, {1: 700, 3: 200}),
        (dict.fromkeys(range(900), 1), dict.fromkeys(range(100, 1000), 1)),
        ({n: 1 + n % 9 for n in range(500)}, {n: 1 + n % 4 for n in range(500)}),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(first, second):
    jaccard = multiset_jaccard(Counter(first), Counter(second))
    signatures = [
        bag_minhash(as_bags(first, second), 128, seed * 10**6) for seed in range(150)
    ]
    estimates = np.array([(a == b).mean() for a, b in signatures])
    expected_std = np.sqrt(jaccard * (1 - jaccard) / 128)
    assert estimates.mean() == pytest.approx(
        jaccard, abs=4 * expected_std / np.sqrt(150)
    )
    assert estimates.std() == pytest.approx(expected_std, rel=0.25)


def test_signature_does_not_depend_on_other_rows_in_batch():
    texts = [
        "",
        "one",
        "a b c d e " * 50,
        generate_text(random.Random(1), 3000),
        " A  B\nC ",
    ]
    batch_signatures = bag_minhash(build_shingle_multisets(pa.array(texts), 5), 64)
    for row, text in enumerate(texts):
        bags = build_shingle_multisets(pa.array(texts)[row : row + 1], 5)
        assert sorted(bags.counts) == sorted(shingles(text).values())
        assert (bag_minhash(bags, 64)[0] == batch_signatures[row]).all()


def test_dense_clusters_chains_and_borderline_pairs_match_brute_force(spark):
    rng = random.Random(2)
    texts = [generate_text(rng, rng.randint(1, 150)) for _ in range(60)]
    base, template, passage = (generate_text(rng, 120) for _ in range(3))
    texts += [apply_random_edits(rng, base, rng.randint(1, 3)) for _ in range(90)] + [
        base.upper()
    ] * 20
    texts += [apply_random_edits(rng, template, 2) for _ in range(50)]
    texts += [f"{passage} {generate_text(rng, rng.randint(5, 60))}" for _ in range(40)]
    texts += ["spam and eggs " * repeats for repeats in (10, 11, 30, 100, 120)]
    for _ in range(25):
        texts.append(
            apply_random_edits(
                rng, texts[-1] if "edit" in texts[-1] else generate_text(rng, 100), 2
            )
        )
    rng.shuffle(texts)

    bags = list(map(shingles, texts))
    candidate_pairs = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if bags[a].keys() & bags[b]
    ]
    edges = [
        (a, b) for a, b in candidate_pairs if multiset_jaccard(bags[a], bags[b]) >= 0.8
    ]
    roots = reference_connected_components(range(len(texts)), edges)
    expected = [(n, root, n == root) for n, root in roots.items()]
    clusters_df = cluster_near_duplicates(
        documents(spark, enumerate(texts)), block_docs=8
    )
    assert sorted(clusters_df.collect()) == expected
    simulate_shuffle_loss(spark)
    assert sorted(clusters_df.collect()) == expected


def test_documents_sharing_only_boilerplate_are_not_compared_pairwise(
    spark, monkeypatch
):
    rng = random.Random(4)
    tiled_row_counts = []
    original_cross_tiles = linking.cross_tiles

    def spy_cross_tiles(*args):
        tiled_row_counts.append(original_cross_tiles(*args).count())
        return original_cross_tiles(*args)

    monkeypatch.setattr(linking, "cross_tiles", spy_cross_tiles)
    template = generate_text(rng, 100)
    texts = [
        " ".join([template, *(f"own{n}.{k}" for k in range(20))]) for n in range(1500)
    ]
    texts += [f"{text} again" for text in texts[:100]]
    clusters_df = cluster_near_duplicates(
        documents(spark, enumerate(texts)), block_docs=32
    )
    assert sorted(clusters_df.collect()) == [
        (n, n % 1500, n < 1500) for n in range(1600)
    ]
    assert len(tiled_row_counts) == 2 and max(tiled_row_counts) <= 3 * 100


def test_handles_edge_case_documents(spark):
    rng = random.Random(3)
    long_text = generate_text(rng, 150_000)
    words = [f"w{n}" for n in range(14)]
    rows = [
        *enumerate([None, "", " \n", "Two words", "two\twords", "two"]),
        (10, long_text),
        (11, apply_random_edits(rng, long_text, 500)),
        (12, long_text[: len(long_text) // 2] + generate_text(rng, 75_000)),
        (20, " ".join(words)),
        (-21, " ".join(words[:12])),
        *[(30, "a repeated row")] * 2,
        (None, "Two words"),
    ]
    roots = {0: 0, 1: 0, 2: 0, 4: 3, 11: 10, 20: -21}
    expected = [
        (doc_id, roots.get(doc_id, doc_id), roots.get(doc_id, doc_id) == doc_id)
        for doc_id, _ in rows
    ]
    docs = with_conflicting_columns(documents(spark, rows), "kept", "class_id")
    assert_same(cluster_near_duplicates(docs), expected)
    deduplicated_rows = drop_near_duplicates(docs).collect()
    assert Counter(row.doc_id for row in deduplicated_rows) == Counter(
        n for n, _, is_kept in expected if is_kept
    )
    assert all(map(has_clashing_columns, deduplicated_rows))


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_detects_near_duplicates_in_text_without_spaces(spark):
    text, unrelated_text = (
        generate_han_text(random.Random(seed), 15) for seed in (1, 2)
    )
    docs = documents(
        spark, enumerate([text, text[:300] + "の" + text[301:], unrelated_text])
    )
    assert_same(
        cluster_near_duplicates(docs), [(0, 0, True), (1, 0, False), (2, 2, True)]
    )


def test_broadcast_row_counts_do_not_exceed_document_count(spark):
    rng = random.Random(9)
    template = generate_text(rng, 300)
    docs = stage(
        documents(
            spark, [(n, f"{template} {generate_text(rng, 5)}") for n in range(60)]
        )
    )
    texts_df = docs.selectExpr("doc_id AS id", "text AS payload")
    with capture_broadcasts(spark) as broadcasts:
        assert {row.class_id for row in cluster_near_duplicates(docs).collect()} == {0}
        edges_df = near_dedup._find_edges_by_prefix_filter(
            texts_df.selectExpr("id", "id AS root"), texts_df, 5, 0.8
        )
        assert {row.id for row in edges_df.collect()} == set(range(60))
    assert all(row_count <= 60 for _, row_count in broadcasts)
