"""End-to-end tests for the corpus pipeline stages. All texts and labels are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from covermill.errors import MissingInputError
from covermill.llm.jobs import build_training_set, filter_known_languages
from covermill.llm.language import LanguageModel
from covermill.llm.queries import VOCABULARY_FILE
from covermill.llm.tables import read_corpus
from covermill.llm.tokens import resolve_tokenizer_path
from covermill.operators.reshape import create_literal_df
from covermill.sources.stored import StoredTable
from covermill.workspace import stage
from tests.llm.support import (
    has_clashing_columns,
    generate_text,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
FOOTER = "ther anst ingwh ther"
REGULAR_DOC_IDS = range(400)


def write_corpus(spark, folder, docs, labels):
    docs_df = with_conflicting_columns(
        create_literal_df(spark, docs, DOCUMENTS_SCHEMA), "score", "n_lines", "kept"
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")
    create_literal_df(spark, labels, LABELS_SCHEMA).write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a corpus with duplicates and edge cases. Every fourth regular document is labelled toxic."""
    rng = random.Random(1)
    langs = rng.choices(["en", "fr"], k=len(REGULAR_DOC_IDS))
    texts = [
        f"{generate_text(rng, 100, langs[n])}{' rude' * (n % 4 == 3)}\n{FOOTER}"
        for n in REGULAR_DOC_IDS
    ]
    docs = [(n, texts[n], langs[n], "web", len(texts[n])) for n in REGULAR_DOC_IDS]
    docs += [
        (1000, None, None, None, None),
        (1001, "12345 !!!", "en", "web", 9),
        (1002, f"new {texts[8]}", langs[8], "web", None),
        (1003, texts[12], langs[12], None, 1),
        (1004, texts[16], langs[16], None, 1),
        *[(1005, generate_text(rng, 3000), None, "web", 0)] * 2,
        (1006, f"{texts[20]}\nthen ther", langs[20], "web", 0),
        (None, generate_text(rng, 100), "en", "web", 0),
    ]
    labels = [(n, 1, int(n % 4 == 3)) for n in REGULAR_DOC_IDS] + [(1000, None, None)]
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), docs, labels)


@pytest.fixture(scope="module")
def results(spark, folder):
    """Return the input rows and each stage's output rows, keyed by stage name."""
    df = read_corpus(spark, folder, "documents")
    rows_by_stage = {"input": df.collect()}
    for name, apply_stage in corpus_pipeline.STAGES:
        df = stage(apply_stage(spark, df, folder))
        rows_by_stage[name] = df.collect()
    return rows_by_stage


def ids(rows):
    return {row.doc_id for row in rows}


def test_all_stages_except_last_preserve_columns(results):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        for row in results[name]:
            assert row.__fields__ == results["input"][0].__fields__
            assert has_clashing_columns(row) and (row.score, row.n_lines) == (
                "score",
                "n_lines",
            )


def test_language_id_drops_only_unidentified_texts(results):
    assert ids(results["input"]) - ids(results["language_id"]) == {1000, 1001}


def test_line_dedup_keeps_first_occurrence(results):
    rows = results["line_dedup"]
    assert len(rows) == len(results["language_id"])
    assert [row.doc_id for row in rows if FOOTER in row.text] == [0]
    assert all(
        row.n_chars == len(row.text) for row in rows if row.doc_id not in (1005, None)
    )


def test_near_dedup_keeps_one_document_per_cluster_and_drops_stubs(results):
    assert ids(results["line_dedup"]) - ids(results["near_dedup"]) == {
        1002,
        1003,
        1004,
        1006,
    }


def test_mixing_downsamples_toxic_documents_without_duplicates(results):
    sampled_ids = [
        row.doc_id for row in results["mixing"] if row.doc_id in REGULAR_DOC_IDS
    ]
    toxic_count = sum(doc_id % 4 == 3 for doc_id in sampled_ids)
    assert len(sampled_ids) == len(set(sampled_ids))
    assert 1 <= toxic_count <= 25 and len(sampled_ids) - toxic_count >= 270


def test_packing_includes_all_remaining_documents(results):
    assert ids(results["packing"]) == ids(results["mixing"])
    assert max(row.offset + row.length for row in results["packing"]) <= 4096


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )


def test_unlabelled_texts_require_fitted_model(spark, folder):
    labelled_df = read_corpus(spark, folder, "documents")
    unlabelled_df = labelled_df.where("doc_id < 50").selectExpr(
        "doc_id", "text", "string(NULL) AS lang"
    )
    with pytest.raises(MissingInputError, match="fitted model"):
        corpus_pipeline.keep_known_languages(spark, unlabelled_df, folder)
    assert (
        filter_known_languages(unlabelled_df, LanguageModel.fit(labelled_df)).count()
        == 50
    )


def test_published_sequences_match_published_documents(spark, folder, tmp_path):
    sequences = build_training_set(
        spark, folder, str(tmp_path), sequence_tokens=512
    ).collect()
    docs = StoredTable(spark, str(tmp_path / "documents")).read().collect()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(VOCABULARY_FILE))
    expected = []
    actual = []
    for doc in docs:
        tokens = [*tokenizer.encode(doc.text, add_special_tokens=False).ids, 1]
        expected += [
            (doc.doc_id, tokens[start : start + 512])
            for start in range(0, len(tokens), 512)
        ]
    for sequence in sequences:
        pieces = np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:])
        actual += zip(
            sequence.doc_ids, (piece.tolist() for piece in pieces), strict=True
        )
    assert len(docs) > 270 and sorted(actual) == sorted(expected)
    assert max(sequence.length for sequence in sequences) <= 512
