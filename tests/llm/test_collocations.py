"""Test the HAT-trie, phrase counts and collocations against naive reference implementations."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from covermill.llm import collocations, phrase_counts
from covermill.llm.collocations import mine_collocations, top_collocations
from covermill.llm.hat_trie import HatTrie
from covermill.llm.phrase_counts import count_phrases
from covermill.operators.reshape import create_literal_df
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import assert_same


@pytest.fixture(scope="module")
def rows():
    """Generate synthetic texts with unusual separators, control characters and a hot bigram."""
    rng = random.Random(5)
    words = [
        "New",
        "york",
        "city",
        "a",
        "a\x01",
        "É",
        "é",
        "😀",
        "x y",
        "\x1f",
        "",
        "-",
    ]
    separators = [" "] * 12 + [
        "\t",
        "  ",
        ". ",
        ",",
        "\n",
        "\r\n",
        "\v",
        "\f",
        "?!",
        ":;",
    ]
    edge_case_texts = [
        "".join(rng.choice(words) + rng.choice(separators) for _ in range(80))
        for _ in range(60)
    ]
    skewed_texts = [
        f"hot pair {generate_text(rng, 1)} hot pair {generate_text(rng, 40)}"
        for _ in range(150)
    ]
    return [
        *(
            (rng.choice(["en", "fr", None, "und", ""]), text)
            for text in edge_case_texts + skewed_texts + edge_case_texts[:5]
        ),
        *[
            ("en", None),
            ("de", ""),
            ("it", " .. "),
            ("es", "la " * 30_000 + "san josé " * 12),
        ],
    ]


def corpus(spark, rows):
    return create_literal_df(spark, rows, "lang string, text string").repartition(3)


def reference_ngram_counts(rows, max_words):
    counts = Counter()
    for lang, text in rows:
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lowercased):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts["und" if lang is None else lang, words[start:end]] += 1
    return counts


def reference_collocations(rows, max_words, min_count, top_n):
    counts = reference_ngram_counts(rows, max_words)
    scored = []
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    max_enclosing_counts = Counter()
    for (lang, words), count in candidates.items():
        for size in range(2, len(words)):
            for subphrase in zip(
                *(words[shift:] for shift in range(size)), strict=False
            ):
                max_enclosing_counts[lang, subphrase] = max(
                    max_enclosing_counts[lang, subphrase], count
                )
    for (lang, words), count in candidates.items():
        split_counts = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        weakest_split = min(
            split_counts,
            key=lambda split: 10**6 * count * count // (split[0] * split[1]),
        )
        score = 10**6 * count * count // (weakest_split[0] * weakest_split[1])
        if 100 * max_enclosing_counts[lang, words] < 50 * count:
            scored.append(
                (lang, " ".join(words), count, *weakest_split, counts[lang, ()], score)
            )
    scored.sort(key=lambda row: (-row[-1], -row[2], row[1].encode()))
    ranks = Counter()
    for lang, *rest in scored:
        ranks[lang] += 1
        if ranks[lang] <= top_n:
            yield lang, ranks[lang], *rest


def test_trie_preserves_counts_after_bursting():
    rng = np.random.default_rng(1)
    trie = HatTrie(3, 21, capacity=16)
    expected = Counter()
    for _ in range(20):
        ids = np.minimum(rng.zipf(1.4, (500, 3)), 2**21 - 1)
        ids[rng.random(500) < 0.2, 2] = 0
        keys = (ids << [42, 21, 0]).sum(axis=1)
        trie.add(*np.unique(keys.astype(np.uint64), return_counts=True))
        for key in keys.tolist():
            expected.update({key >> shift << shift for shift in (0, 21, 42, 63)})
    assert trie.height == 3
    assert (np.diff(trie.entries()[0].astype(np.int64)) > 0).all()
    keys, counts = trie.prefix_counts()
    assert sorted(zip(keys.tolist(), counts.tolist(), strict=True)) == sorted(
        expected.items()
    )


@pytest.mark.parametrize(
    ("max_words", "options"),
    [
        (2, {}),
        (3, {"spill_keys": 500, "partition_bytes": 4000}),
        (4, {"partition_bytes": 50_000}),
    ],
)
def test_counts_are_exact_regardless_of_spill_frequency(
    spark, rows, monkeypatch, max_words, options
):
    monkeypatch.setattr(phrase_counts, "_CHUNK_BYTES", 700)
    expected = [
        (lang, " ".join(words), len(words), total)
        for (lang, words), total in reference_ngram_counts(rows, max_words).items()
        if total >= 2
    ]
    assert_same(count_phrases(corpus(spark, rows), max_words, 2, **options), expected)


def test_hot_bigram_is_distributed_across_partitions():
    text = " ".join(f"hot pair w{number}." for number in range(20_000)).encode()
    runs = phrase_counts._spill_runs(iter([("en", text)]), 3, 10**6, partitions=320)
    sizes = [len(phrases) for _, _, phrases, _, _ in runs]
    assert max(sizes) < 0.02 * sum(sizes)


@pytest.mark.parametrize(("max_words", "min_count", "top"), [(3, 3, 2000), (4, 2, 25)])
def test_collocations_match_reference(spark, rows, max_words, min_count, top):
    docs = with_conflicting_columns(
        corpus(spark, rows), "phrase", "count", "rank", "partition"
    )
    actual = top_collocations(mine_collocations(docs, max_words, min_count), top)
    assert_same(actual, list(reference_collocations(rows, max_words, min_count, top)))


def test_scores_stay_exact_beyond_64_bits(spark, monkeypatch):
    bigram_count = 10**15 - 1
    prefix_count = 10**15
    suffix_count = 10**15 + 7
    counts = [
        ("en", "", 0, 9 * bigram_count),
        ("en", "x", 1, prefix_count),
        ("en", "y", 1, suffix_count),
        ("en", "x y", 2, bigram_count),
    ]
    counts_df = create_literal_df(
        spark, counts, "lang string, phrase string, words int, count long"
    )
    monkeypatch.setattr(collocations, "count_phrases", lambda *_: counts_df)
    assert (
        mine_collocations(counts_df).first()["score"]
        == 10**6 * bigram_count * bigram_count // (prefix_count * suffix_count)
        == 999_999
    )


@pytest.mark.parametrize(
    "texts", [[], [("en", None), (None, "")]], ids=["no rows", "no words"]
)
def test_corpus_without_words_has_no_collocations(spark, texts):
    assert top_collocations(mine_collocations(corpus(spark, texts))).isEmpty()
