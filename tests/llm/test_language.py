"""Tests for language identification on held-out texts. The toy languages are synthetic."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from covermill.llm import language, queries
from covermill.llm.language import LanguageModel
from covermill.llm.tables import read_corpus
from covermill.operators.reshape import create_literal_df
from tests.llm.support import (
    SYLLABLES,
    documents,
    has_clashing_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_as_dict, data_folder, collect_sorted_rows

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def make_labelled_docs(spark, seed, size, extra_rows=()):
    rng = random.Random(seed)
    langs = rng.choices(list(SYLLABLES), [12, 2, 2, 1, 1], k=size)
    rows = [
        (n, generate_text(rng, rng.randint(8, 40), lang), lang)
        for n, lang in enumerate(langs)
    ]
    return create_literal_df(spark, [*rows, *extra_rows], LABELLED_SCHEMA)


@pytest.fixture(scope="module")
def training(spark):
    edge_case_rows = [
        (None, "ther", "en"),
        (-1, None, "xx"),
        (-2, "123", "yy"),
        *[(-3, "ther", None)] * 2,
    ]
    return with_conflicting_columns(
        make_labelled_docs(spark, 1, 900, edge_case_rows), "ticket", "place"
    )


@pytest.fixture(scope="module")
def model(training):
    return LanguageModel.fit(training, examples_per_language=100)


def test_pairwise_svms_are_trained_only_between_and_within_families(model):
    assert model.families == [["de", "en"], ["es", "fr"], ["ja"]]
    assert [weights.shape[1] for weights in model.machines.values()] == [3, 1, 1, 0]


def test_distinguishes_related_languages(spark, model):
    predictions = model.predict(make_labelled_docs(spark, 2, 600)).collect()
    for lang in SYLLABLES:
        assert (
            np.mean([row.lang_pred == lang for row in predictions if row.lang == lang])
            >= 0.97
        )


def test_training_does_not_depend_on_partitioning(training, model):
    refitted_model = LanguageModel.fit(
        training.repartition(5), examples_per_language=100
    )
    assert all(
        (refitted_model.machines[key] == weights).all()
        for key, weights in model.machines.items()
    )


def test_handles_edge_case_texts(spark, model):
    rng = random.Random(3)
    mostly_spanish = (
        generate_text(rng, 20_000, "de") + " " + generate_text(rng, 300_000, "es")
    )
    texts = [
        None,
        "",
        " 12 ² ?! 😀́",
        mostly_spanish,
        generate_text(rng, 30, "fr").upper(),
        "ж",
    ]
    rows = [*enumerate(texts), (None, texts[4]), (None, texts[4])]
    docs = with_conflicting_columns(documents(spark, rows), "score", "lang_pred")
    predictions = {
        row.doc_id: (row.lang_pred, row.score) for row in model.predict(docs).collect()
    }
    assert [predictions[n] for n in range(3)] == [("und", 0)] * 3
    assert (predictions[3][0], predictions[4][0], predictions[None]) == (
        "es",
        "fr",
        predictions[4],
    )
    assert 0 <= predictions[5][1] < 0.6 and 0.8 < predictions[4][1] <= 1

    filtered_rows = model.keep_recognised(
        docs, min_score=0.6, languages=["fr"]
    ).collect()
    assert sorted(str(row.doc_id) for row in filtered_rows) == ["4", "None", "None"]
    assert all(
        has_clashing_columns(row) and row.score == "score" for row in filtered_rows
    )


def test_features_do_not_depend_on_chunk_size(monkeypatch):
    text = generate_text(random.Random(4), 200)
    char_classes = language._build_character_class_table()
    expected = language._extract_features(text, char_classes)
    for size in (1, 7, len(text) + 1):
        monkeypatch.setattr(language, "_CHARS_AT_ONCE", size)
        assert np.array_equal(language._extract_features(text, char_classes), expected)


@pytest.mark.parametrize(
    ("rows", "expected"), [([], "und"), ([(1, "abc", "xx")], "xx")]
)
def test_handles_fewer_than_two_training_languages(spark, rows, expected):
    training_df = create_literal_df(spark, rows, LABELLED_SCHEMA)
    model = LanguageModel.fit(training_df)
    assert collect_sorted_rows(
        model.predict(documents(spark, [(1, "ther")])), "lang_pred"
    ) == [(expected,)]
    assert model.predict(training_df.limit(0)).collect() == []


def test_rejects_too_many_unrelated_labels(training):
    with pytest.raises(ValueError, match="more than 5 machines"):
        LanguageModel.fit(training, families={}, max_machines=5)


def test_held_out_accuracy_on_the_sample_corpus(spark):
    folder = data_folder("sf0.01")
    true_labels = collect_as_dict(
        read_corpus(spark, folder, "documents"), "doc_id", "lang"
    )
    predictions = queries.document_languages(spark, folder).collect()
    assert len(predictions) == len(true_labels)
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.98
    )


def test_svm_margins_and_voting_match_reference(spark):
    training = make_labelled_docs(spark, 5, 120)
    char_classes = language._build_character_class_table()
    model = LanguageModel.fit(training)
    examples = training.collect()

    def vectorize(text):
        return np.bincount(*language._extract_features(text, char_classes), 1 << 16)

    def fit_reference_svm(positive_langs, negative_langs):
        """Solve the weighted hinge-loss dual by projected gradient on the full kernel matrix."""
        rows = [row for row in examples if row.lang in positive_langs + negative_langs]
        signs = np.array([1 if row.lang in positive_langs else -1 for row in rows])
        signed_features = signs[:, None] * np.array(
            [vectorize(row.text) for row in rows]
        )
        kernel = signed_features @ signed_features.T
        duals = np.zeros(len(rows))
        upper_bounds = len(rows) / (signs == signs[:, None]).sum(axis=1)
        for _ in range(20_000):
            duals = (duals + (1 - kernel @ duals) / len(rows)).clip(0, upper_bounds)
        return duals @ signed_features

    def predict_one_vs_one(classes, features):
        votes = np.zeros((len(features), len(classes)))
        for first, second in combinations(range(len(classes)), 2):
            is_positive = (
                features @ fit_reference_svm(classes[first], classes[second]) >= 0
            )
            votes[np.arange(len(features)), np.where(is_positive, first, second)] += 1
        return votes.argmax(axis=1)

    texts = collect_sorted_rows(make_labelled_docs(spark, 6, 60), "doc_id", "text")
    features = np.array([vectorize(text) for _, text in texts])
    margins = features @ model.machines[0][:, 0]
    assert margins == pytest.approx(
        features @ fit_reference_svm(["de"], ["en"]), abs=0.05
    )
    predictions_by_family = [
        predict_one_vs_one([[lang] for lang in family], features)
        for family in model.families
    ]
    expected = {
        texts[row][0]: model.families[family][predictions_by_family[family][row]]
        for row, family in enumerate(predict_one_vs_one(model.families, features))
    }
    assert (
        collect_as_dict(model.predict(documents(spark, texts)), "doc_id", "lang_pred")
        == expected
    )
