"""Tests comparing sentence span deduplication with brute force. All texts are synthetic."""

from __future__ import annotations

import random
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from covermill.llm import queries
from covermill.llm.span_dedup import remove_repeated_spans, split_sentences
from covermill.llm.tables import read_corpus
from tests.llm.support import (
    documents,
    has_clashing_columns,
    generate_text,
    generate_han_text,
    with_conflicting_columns,
)
from tests.support import assert_same, collect_as_dict, data_folder


def generate_paragraph(rng, sentences, words=8):
    return "".join(f"{generate_text(rng, words)}. " for _ in range(sentences))


def enumerate_spans(sentences):
    """Return the sentence index ranges to check for duplicates.

    Of the spans that meet the minimum length, these are the shortest starting at each
    sentence, the shortest ending at each sentence, and all with exactly three sentences.
    """
    word_counts = [len(sentence.split()) for sentence in sentences]
    sentence_count = len(sentences)

    def meets_min_length(span):
        words = sum(word_counts[i] for i in span)
        return words >= 40 or (words >= 20 and len(span) >= 3)

    spans = set()
    for i in range(sentence_count):
        forward_spans = (range(i, end) for end in range(i + 1, sentence_count + 1))
        backward_spans = (range(start, i + 1) for start in range(i, -1, -1))
        three_sentence_spans = [range(i, i + 3)] if i + 3 <= sentence_count else []
        spans |= {
            next(filter(meets_min_length, candidates), None)
            for candidates in (forward_spans, backward_spans, three_sentence_spans)
        }
    return sorted(spans - {None}, key=min)


def reference_span_dedup(rows):
    """Deduplicate spans in document order, keeping the first occurrence of each."""
    seen = set()
    for doc_id, text in sorted(rows):
        sentences, removed_indices = split_sentences(text), set()
        for span in enumerate_spans(sentences):
            span_key = tuple(
                word for i in span for word in sentences[i].lower().split()
            )
            removed_indices |= set(span) if span_key in seen else set()
            seen.add(span_key)
        deduped_text = "".join(
            sentence for i, sentence in enumerate(sentences) if i not in removed_indices
        )
        yield doc_id, deduped_text, len(sentences), len(removed_indices), len(
            text
        ) - len(deduped_text)


@settings(max_examples=500, deadline=None, database=None)
@given(st.text('a .!?…。"”)\n\t'))
def test_sentence_splitting_is_lossless(text):
    sentences = split_sentences(text)
    assert "".join(sentences) == text
    assert all(sentences)


def test_detects_sentence_boundaries():
    expected = [" Pi is 3.14. ", '"Really?!" ', "See a.example\n\n", "はい。", "End"]
    assert split_sentences("".join(expected)) == expected


def test_shared_passage_dedup_matches_brute_force(spark):
    rng = random.Random(1)
    passages = [
        generate_paragraph(rng, rng.randint(1, 6), rng.randint(2, 30))
        for _ in range(12)
    ]
    rows = []
    for doc_id in rng.sample(range(10_000), 300):
        parts = [
            passages[0].upper(),
            *rng.choices(passages, k=2),
            generate_paragraph(rng, 2),
            "\n",
        ]
        rows.append((doc_id, "".join(rng.sample(parts, rng.randint(0, 5)))))
    assert_same(
        remove_repeated_spans(documents(spark, rows, 5)),
        list(reference_span_dedup(rows)),
    )


def test_sample_corpus_matches_brute_force(spark):
    data_dir = data_folder("sf0.01")
    rows = read_corpus(spark, data_dir, "documents").select("doc_id", "text").collect()
    assert_same(
        queries.deduplicated_passages(spark, data_dir), list(reference_span_dedup(rows))
    )


def test_removes_long_duplicate_sentence_but_keeps_short_spans(spark):
    rng = random.Random(2)
    long_sentence = generate_paragraph(rng, 1, 55)
    short_span = "Yes. Thank you. Good night. "
    unique = [generate_paragraph(rng, 3) for _ in range(4)]
    rows = [
        (1, unique[0] + long_sentence + unique[1] + short_span),
        (2, unique[2] + long_sentence + unique[3] + short_span),
    ]
    actual = collect_as_dict(
        remove_repeated_spans(documents(spark, rows)), "doc_id", "text"
    )
    assert actual == {1: rows[0][1], 2: unique[2] + unique[3] + short_span}


def test_removes_entire_duplicate_passage_regardless_of_sentence_lengths(spark):
    rng = random.Random(4)
    length_cases = [
        (40, 24, 15),
        (45, 5),
        (30, 15, 2, 2, 2),
        *product((7, 19, 41), repeat=3),
    ]
    rows, expected = [], []
    for sentence_lengths in length_cases:
        passage = "".join(
            generate_paragraph(rng, 1, words) for words in sentence_lengths
        )
        unique = [generate_paragraph(rng, 3) for _ in range(5)]
        original = unique[0] + passage + unique[1]
        rows += [
            original,
            unique[2] + passage + unique[3],
            unique[4] + passage,
            passage,
        ]
        expected += [original, unique[2] + unique[3], unique[4], ""]
    deduped_df = remove_repeated_spans(documents(spark, list(enumerate(rows))))
    assert collect_as_dict(deduped_df, "doc_id", "text") == dict(enumerate(expected))


def test_removes_three_line_duplicate_with_different_line_breaks(spark):
    words = generate_text(random.Random(5), 130).split()

    def wrap_lines(first_break, second_break):
        return "\n".join(
            map(
                " ".join,
                (
                    words[:first_break],
                    words[first_break:second_break],
                    words[second_break:],
                ),
            )
        )

    rows = [(1, wrap_lines(41, 85)), (2, wrap_lines(44, 88))]
    actual = collect_as_dict(
        remove_repeated_spans(documents(spark, rows)), "doc_id", "text"
    )
    assert actual == {1: rows[0][1], 2: ""}


def test_handles_edge_case_documents(spark):
    rng = random.Random(3)
    passage = generate_paragraph(rng, 3)
    other_passage = generate_paragraph(rng, 3)
    long_passage = generate_paragraph(rng, 20_000)
    rows = [
        (1, None),
        (2, ""),
        *[(3, passage)] * 4,
        (4, passage),
        (4, other_passage),
        (None, passage),
        (5, long_passage + long_passage),
    ]
    deduped_df = remove_repeated_spans(
        with_conflicting_columns(documents(spark, rows), "n_removed")
    )
    assert all(map(has_clashing_columns, deduped_df.collect()))
    assert_same(
        deduped_df.select("doc_id", "text", "n_removed"),
        [
            (1, None, 0),
            (2, "", 0),
            *[(3, passage, 0)] * 4,
            (4, "", 3),
            (4, other_passage, 0),
            (None, passage, 0),
            (5, long_passage, 20_000),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []


def test_removes_duplicate_passage_without_spaces(spark):
    passage, unique = (generate_han_text(random.Random(seed), 15) for seed in (1, 2))
    deduped_df = remove_repeated_spans(
        documents(spark, enumerate([passage, passage, unique + passage]))
    )
    assert collect_as_dict(deduped_df, "doc_id", "text") == {
        0: passage,
        1: "",
        2: unique,
    }
