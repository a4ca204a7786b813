"""Tests for tokenization, chunking and sequence packing. All test texts are synthetic."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from covermill.llm import queries
from covermill.llm.packing import SumOfSquaresPacker, assemble_sequences, pack_pieces
from covermill.llm.tables import read_corpus
from covermill.llm.tokens import TOKEN_DTYPE, tokenize_and_chunk, resolve_tokenizer_path
from covermill.operators.reshape import create_literal_df
from tests.llm.support import (
    documents,
    has_clashing_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same, data_folder

PIECES_SCHEMA = "doc_id long, piece int, length long"


def reference_token_ids(vocabulary, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(vocabulary))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


def sequence_lengths(rows):
    """Return the length of each sequence, asserting that it has no gaps or overlaps."""
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    return list(end_offsets.values())


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, 12), max_size=40))
def test_each_placement_minimizes_sum_of_squares(sizes):
    def sum_of_squares(loads):
        return sum(
            count**2 for count in Counter(n for n in loads if 0 < n < 12).values()
        )

    packer = SumOfSquaresPacker(12)
    loads = [0] * (len(sizes) + 1)
    for size in sizes:
        candidate_costs = [
            sum_of_squares([*loads[:i], load + size, *loads[i + 1 :]])
            for i, load in enumerate(loads)
            if 0 < load <= 12 - size
        ]
        bin_index, offset = packer.place(size)
        assert offset == loads[bin_index] <= 12 - size
        loads[bin_index] += size
        assert (offset > 0) == bool(candidate_costs)
        assert not candidate_costs or sum_of_squares(loads) == min(candidate_costs)


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunked_token_ids_match_reference_tokenizer(spark, vocabulary):
    rng = random.Random(1)
    symbols = [*" \n\t\x0b\x1c\x85\xa0 ^'s.1İΣé́\0😀字", "<|endoftext|>"]
    texts = [None, "", " \n", "x" * 5000, generate_text(rng, 60_000, "fr")]
    texts += ["".join(rng.choices(symbols, k=40)) for _ in range(300)]
    docs_df = with_conflicting_columns(
        documents(spark, enumerate(texts)), "ids", "piece"
    )
    tokens_by_doc = defaultdict(list)
    for row in sorted(
        tokenize_and_chunk(docs_df, resolve_tokenizer_path(vocabulary), 64, 1).collect()
    ):
        assert row.start == 64 * row.piece == len(tokens_by_doc[row.doc_id])
        assert 1 <= row.length == len(row.ids) // 4 <= 64
        tokens_by_doc[row.doc_id] += np.frombuffer(row.ids, TOKEN_DTYPE).tolist()
    assert list(tokens_by_doc.values()) == reference_token_ids(vocabulary, texts)


def test_sharded_packing_is_dense_and_independent_of_partitioning(spark):
    rng = random.Random(2)
    rows = [(n, 0, min(100, 1 + int(rng.expovariate(1 / 25)))) for n in range(6000)]
    pieces_df = create_literal_df(spark, rows, PIECES_SCHEMA)
    packed_df = pack_pieces(pieces_df, 100, pieces_per_shard=1000)
    lengths = sequence_lengths(packed_df.collect())
    assert max(lengths) == 100
    assert sum(lengths) == sum(length for *_, length in rows) > 99.5 * len(lengths)
    assert_same(
        pack_pieces(pieces_df.repartition(7), 100, pieces_per_shard=1000), packed_df
    )


def test_packing_preserves_duplicate_null_and_invalid_pieces(spark):
    rows = [
        (1, 0, 6),
        (1, 0, 6),
        (None, None, 4),
        (2, 0, 4),
        (3, 0, None),
        (4, 0, 0),
        (5, 0, 11),
    ]
    pieces_df = with_conflicting_columns(
        create_literal_df(spark, rows, PIECES_SCHEMA), "offset", "sequence_id"
    )
    packed_rows = pack_pieces(pieces_df, 10).collect()
    assert all(map(has_clashing_columns, packed_rows))
    assert sequence_lengths([row for row in packed_rows if row.offset is not None]) == [
        10,
        10,
    ]
    assert sorted(row.doc_id for row in packed_rows if row.sequence_id is None) == [
        3,
        4,
        5,
    ]


def test_assembled_sequences_round_trip_document_tokens(spark):
    rng = random.Random(3)
    texts = [generate_text(rng, rng.randint(0, 9)) for _ in range(50)]
    docs_df = documents(spark, enumerate(texts))
    pieces_df = tokenize_and_chunk(
        docs_df, resolve_tokenizer_path(queries.VOCABULARY_FILE), 64, 1
    )
    tokens_by_doc = {}
    for sequence in assemble_sequences(pack_pieces(pieces_df, 64)).collect():
        pieces = np.split(
            np.frombuffer(sequence.ids, TOKEN_DTYPE), sequence.offsets[1:]
        )
        tokens_by_doc |= {
            doc_id: piece.tolist()
            for doc_id, piece in zip(sequence.doc_ids, pieces, strict=True)
        }
    assert tokens_by_doc == dict(
        enumerate(reference_token_ids(queries.VOCABULARY_FILE, texts))
    )


def test_empty_input_returns_no_rows(spark):
    assert queries.build_sequence_layout(documents(spark, [])).collect() == []


def test_packs_entire_sample_corpus(spark):
    data_dir = data_folder("sf0.01")
    doc_ids, texts = zip(
        *read_corpus(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    expected = {
        (doc_id, start): zlib.crc32(
            np.array(token_ids[start : start + 4096], TOKEN_DTYPE)
        )
        for doc_id, token_ids in zip(
            doc_ids, reference_token_ids(queries.VOCABULARY_FILE, texts), strict=True
        )
        for start in range(0, len(token_ids), 4096)
    }
    packed_rows = queries.packed_documents(spark, data_dir).collect()
    assert {(row.doc_id, row.start): row.ids_crc32 for row in packed_rows} == expected
    lengths = sequence_lengths(packed_rows)
    assert max(lengths) <= 4096 < sum(lengths) / len(lengths) / 0.99
