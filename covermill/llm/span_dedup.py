"""Deduplicate passages by detecting repeated spans of consecutive sentences."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covermill.functions.columns import alias_expressions
from covermill.llm.batches import Batches, split_batches_by_size
from covermill.llm.frames import enrich_from_lookup, text_or_empty
from covermill.llm.words import has_unspaced_script, spaced

# A sentence ends at a line break, at a full-width terminator, or at whitespace after a terminator
# and any closing quotes or brackets. It includes its trailing whitespace, so splitting is lossless.
_SENTENCE_PATTERN = re.compile(
    r"""\s*+(?:[^.!?…。！？\n]++|[.!?…]++["'”’»)\]]*+(?!\s))*+[.!?…。！？]*+["'”’»)\]]*+\s*+"""
)
_CHUNK_BYTES = 32 << 20


def split_sentences(text: str) -> list[str]:
    """Split text into sentences that concatenate back to the original text."""
    return _SENTENCE_PATTERN.findall(text)[:-1]


def remove_repeated_spans(
    docs: DataFrame, sentences: int = 3, min_words: int = 20, max_words: int = 40
) -> DataFrame:
    """Remove every sentence that is part of a span seen earlier in the corpus.

    Every window of `sentences` sentences with at least `min_words` words is a span. A span also
    starts at each sentence, and one ends at each, so that a repeated passage is removed in full.
    These spans are extended until they reach `min_words` words, since a few short sentences can
    repeat by chance, and stop early once they reach `max_words`, so that one or two long sentences
    are also detected. Matching ignores case and whitespace, and in scripts without spaces each
    character counts as a word. Earlier means a lower doc_id or a prior position in the same text.

    All rows and columns are returned, with `text` cleaned and with n_sentences, n_removed and
    removed_chars added or replaced. Only 128-bit span hashes are shuffled for comparison.

    Null text stays null and, like empty text, has no sentences. Rows with the same doc_id and text
    are treated as one document and get the same result; different texts with the same doc_id are
    ordered by their hash. Rows with a null doc_id keep their text. Empty input returns no rows.
    """
    doc_key = {
        "doc_id": F.col("doc_id").cast("long"),
        "version": F.xxhash64(text_or_empty()),
    }
    spans = (
        docs.select(*alias_expressions({**doc_key, "text": text_or_empty()}))
        .where("doc_id IS NOT NULL")
        .mapInArrow(
            partial(
                _hash_spans,
                sentences=sentences,
                min_words=min_words,
                max_words=max_words,
            ),
            "high long, low long, doc_id long, version long, first int, last int, repeats boolean",
        )
    )
    occurrence_rank = F.rank().over(
        Window.partitionBy("high", "low").orderBy("doc_id", "version", "first")
    )
    duplicate_spans = (
        spans.withColumn("place", occurrence_rank)
        .where("repeats OR place > 1")
        .groupBy(*doc_key)
        .agg(F.collect_set(F.array("first", "last")).alias("spans"))
    )

    remove_spans_udf = F.arrow_udf(
        _remove_spans,
        "struct<text: string, n_sentences: long, n_removed: long, removed_chars: long>",
    )

    def build_output_columns(lookup_row: Column) -> dict[str, Column]:
        result = remove_spans_udf(F.col("text").cast("string"), lookup_row["spans"])
        return {
            "text": F.coalesce(result["text"], "text"),
            **{
                name: result[name]
                for name in ("n_sentences", "n_removed", "removed_chars")
            },
        }

    return enrich_from_lookup(docs, duplicate_spans, doc_key, build_output_columns)


def _iter_shortest_span_ranges(
    word_counts: list[int], sentences: int, min_words: int, max_words: int
) -> Iterator[tuple[int, int]]:
    """Yield the half-open range of the shortest span starting at each sentence."""
    end = window_words = 0
    for first, first_sentence_words in enumerate(word_counts):
        while window_words < max_words and (
            end - first < sentences or window_words < min_words
        ):
            if end == len(word_counts):
                return
            window_words += word_counts[end]
            end += 1
        yield first, end
        window_words -= first_sentence_words


def _iter_distinct_spans(
    text: str, sentences: int, min_words: int, max_words: int
) -> Iterator[tuple[bytes, int, int]]:
    """Yield the hash and the first and last sentence index of each distinct span range."""
    sentence_texts = split_sentences(text.lower())
    words = [
        sentence.split()
        for sentence in (
            map(spaced, sentence_texts) if has_unspaced_script(text) else sentence_texts
        )
    ]
    normalized = [" ".join(sentence).encode() for sentence in words]
    word_counts = list(map(len, words))
    num_sentences = len(words)
    span_ranges = set(
        _iter_shortest_span_ranges(word_counts, sentences, min_words, max_words)
    )
    for first, end in _iter_shortest_span_ranges(
        word_counts[::-1], sentences, min_words, max_words
    ):
        span_ranges.add((num_sentences - end, num_sentences - first))
    for first, end in enumerate(range(sentences, num_sentences + 1)):
        if sum(word_counts[first:end]) >= min_words:
            span_ranges.add((first, end))
    for first, end in span_ranges:
        yield xxhash.xxh3_128_digest(b" ".join(normalized[first:end])), first, end - 1


def _hash_spans(batches: Batches, **shape: int) -> Batches:
    """Emit one row per span, flagging duplicates within each batch before the shuffle.

    Only the first occurrence in a batch keeps its hash. Duplicates are keyed by their position
    instead, so a passage that appears in every document doesn't cause skew.
    """
    for batch in split_batches_by_size(batches, "text", _CHUNK_BYTES):
        digests = bytearray()
        first_indices = array("i")
        last_indices = array("i")
        span_counts = []
        for text in batch["text"]:
            previous_count = len(last_indices)
            for digest, first, last in _iter_distinct_spans(text.as_py(), **shape):
                digests += digest
                first_indices.append(first)
                last_indices.append(last)
            span_counts.append(len(last_indices) - previous_count)
        if not last_indices:
            continue
        high, low = np.frombuffer(digests, "<i8").reshape(-1, 2).T
        doc_id = np.repeat(batch["doc_id"].to_numpy(), span_counts)
        version = np.repeat(batch["version"].to_numpy(), span_counts)
        spans = np.stack([high, low, doc_id, version, first_indices, last_indices])
        spans = spans[:, np.lexsort(spans[4::-1])]

        is_new_hash = np.append(True, (spans[:2, 1:] != spans[:2, :-1]).any(axis=0))
        is_distinct = np.append(True, (spans[:, 1:] != spans[:, :-1]).any(axis=0))
        spans = spans[:, is_distinct]
        is_duplicate = ~is_new_hash[is_distinct]
        high, low, doc_id, version, first, last = spans
        yield pa.record_batch(
            {
                "high": np.where(is_duplicate, doc_id, high),
                "low": np.where(is_duplicate, first, low),
                "doc_id": doc_id,
                "version": version,
                "first": first.astype(np.int32),
                "last": last.astype(np.int32),
                "repeats": is_duplicate,
            }
        ).take(np.argsort(doc_id, kind="stable"))


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove spans from each text, returning the result (null if unchanged) and removal counts."""
    cleaned_texts, counts = [], []
    for text, span_ranges in zip(texts, spans.to_pylist(), strict=True):
        sentences = split_sentences(text.as_py() or "")
        removed_indices = {
            i for first, last in span_ranges or () for i in range(first, last + 1)
        }
        remaining = (
            sentence for i, sentence in enumerate(sentences) if i not in removed_indices
        )
        cleaned_texts.append("".join(remaining) if removed_indices else None)
        counts.append(
            (
                len(sentences),
                len(removed_indices),
                sum(len(sentences[i]) for i in removed_indices),
            )
        )
    columns = map(pa.array, np.array(counts, np.int64).reshape(-1, 3).T)
    return pa.StructArray.from_arrays(
        [pa.array(cleaned_texts, pa.string()), *columns],
        ["text", "n_sentences", "n_removed", "removed_chars"],
    )
