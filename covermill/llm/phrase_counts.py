"""Exact counts of all short phrases (word n-grams) in a corpus.

1. Each task assigns ids to the words it reads and counts the phrase starting at each word, using
   one HAT-trie per language. Shorter phrases are prefixes, so their counts are subtree sums.
2. When a task exceeds its memory budget, it spills its largest trie as sorted runs, one per prefix
   partition. Runs store the phrase text, so tasks need no shared vocabulary and hash collisions
   cannot affect the counts.
3. Runs are shuffled by partition and merged. Rare phrases, the vast majority, are filtered out
   during the merge without ever being materialized as rows.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covermill.llm.batches import map_records, splitmix64
from covermill.llm.frames import text_or_empty
from covermill.llm.hat_trie import HatTrie

# Lowercase A-Z, map tabs to spaces and map segment delimiters to line feeds.
_NORMALIZATION_TABLE = bytes.maketrans(b"\t.,;:!?\v\f\r", b" " + b"\n" * 9).lower()
_REST_OF_WORD = re.compile(rb"[^ \n]*")
_CHUNK_BYTES = 1 << 20
_KEYS_IN_CACHE = 1 << 14
# Approximate memory cost of one vocabulary entry, measured in trie keys.
_KEYS_PER_WORD = 4

_RUN_SCHEMA = (
    "partition long, lang string, phrases binary, lengths binary, counts binary"
)

SortedRun = tuple[pa.Array, np.ndarray]


def count_phrases(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    spill_keys: int = 1_500_000,
    partition_bytes: int = 2 << 20,
) -> DataFrame:
    """Count phrases of up to `max_words` words that occur at least `min_count` times per language.

    Returns the columns `lang`, `phrase`, `words` (the phrase length) and `count`.

    Texts are lowercased (A-Z only) and split into segments at . , ; : ! ? and at line feed,
    vertical tab, form feed and carriage return. Spaces and tabs separate words. Phrases never cross
    a segment boundary, and occurrences may overlap. The empty phrase holds the total word count of
    its language.

    Each task holds at most about `spill_keys` phrases in memory, and there is one prefix partition
    per `partition_bytes` of text. Neither affects the result. `max_words` must be 2, 3 or 4.

    Null text is treated as empty and null lang as "und". Long texts are not truncated, duplicate
    rows are each counted, other columns are ignored and empty input returns no rows.
    """
    if not 2 <= max_words <= 4 or min_count < 1:
        raise ValueError(
            "Phrases have at most 2, 3 or 4 words, and min_count must be positive"
        )
    texts = docs.select(
        F.expr("coalesce(string(lang), 'und') AS lang"),
        text_or_empty().cast("binary").alias("text"),
    )
    partitions = (
        1 + (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // partition_bytes
    )
    spill = partial(
        _spill_runs, words=max_words, spill_keys=spill_keys, partitions=partitions
    )
    runs = map_records(texts, spill, _RUN_SCHEMA)
    shuffled_runs = runs.repartition("partition", "lang").sortWithinPartitions(
        "partition", "lang"
    )
    merge = partial(_merge_partitions, min_count=min_count, merge_keys=spill_keys // 2)
    return map_records(
        shuffled_runs, merge, "lang string, phrase binary, words int, count long"
    ).select("lang", F.col("phrase").cast("string"), "words", "count")


class _PhraseCounter:
    """A task's in-memory phrase counts for one language since its last spill.

    Words are stored with a trailing space, so phrases sort in the order of their word sequences.
    """

    def __init__(self, words: int) -> None:
        self._words, self._bits = words, 63 // words
        self._shifts = self._bits * np.arange(words, dtype=np.uint64)[::-1, None]
        self._ids = defaultdict(count(1).__next__, {b"": 0})
        self._trie = HatTrie(words, self._bits)
        self.size = 0

    def is_short_of_ids(self) -> bool:
        """Return whether another chunk could overflow the word id range of a packed key."""
        return len(self._ids) >= 1 << (self._bits - 1)

    def add(self, chunk: bytes, lookahead: bytes) -> None:
        """Count the phrases that start in `chunk`, including those that extend into `lookahead`."""
        words, segment_ids = _split_words(chunk + lookahead)
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        ids = np.fromiter(
            map(self._ids.__getitem__, distinct_words), np.uint64, len(distinct_words)
        )
        ids = ids[encoded.indices.to_numpy()]
        keys = ids.copy()
        for offset in range(1, self._words):
            keys <<= self._bits
            keys[:-offset] |= ids[offset:] * (
                segment_ids[offset:] == segment_ids[:-offset]
            )
        self._trie.add(
            *np.unique(keys[: len(keys) - len(lookahead.split())], return_counts=True)
        )
        self.size = len(self._trie) + _KEYS_PER_WORD * len(self._ids)

    def spill(self, partitions: int) -> Iterator[tuple[int, SortedRun]]:
        """Yield all counts as one run per non-empty partition, sorted by phrase bytes."""
        keys, counts = self._trie.prefix_counts()
        vocabulary = pa.array(list(self._ids), pa.large_binary())
        ranks = pc.sort_indices(vocabulary).to_numpy().argsort().astype(np.uint64)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self._ids), np.uint64, len(ranks)
        )
        sort_keys = np.empty_like(keys)
        partition_ids = np.empty(len(keys), np.min_scalar_type(partitions))
        for start in range(0, len(keys), _KEYS_IN_CACHE):
            block = slice(start, start + _KEYS_IN_CACHE)
            ids = self._unpacked(keys[block])
            sort_keys[block] = (ranks[ids] << self._shifts).sum(axis=0)
            partition_ids[block] = _assign_prefix_partitions(hashes[ids], partitions)

        order = sort_keys.argsort()
        order = order[partition_ids[order].argsort(kind="stable")]
        nonempty_partitions, sizes = np.unique(partition_ids, return_counts=True)
        for partition, indices in zip(
            nonempty_partitions.tolist(), np.split(order, sizes.cumsum()), strict=False
        ):
            phrase_words = vocabulary.take(self._unpacked(keys[indices]).T.ravel())
            offsets, data = phrase_words.buffers()[1:]
            phrase_offsets = np.frombuffer(offsets, np.int64, len(phrase_words) + 1)[
                :: self._words
            ]
            yield partition, (
                _to_phrase_array(data, np.diff(phrase_offsets)),
                counts[indices],
            )

    def _unpacked(self, keys: np.ndarray) -> np.ndarray:
        """Unpack keys into word ids, with one row per word position."""
        return (keys >> self._shifts & 2**self._bits - 1).view(np.int64)


def _assign_prefix_partitions(word_hashes: np.ndarray, partitions: int) -> np.ndarray:
    """Assign each phrase to a partition based on its word hashes.

    The first two words determine the base partition. Longer phrases are salted across a sixteenth
    of all partitions, so that a very common bigram doesn't cause skew.
    """
    first, second, *rest = word_hashes
    salt = splitmix64(sum(rest, first)) % (1 + partitions // 16)
    return (splitmix64(splitmix64(first) + second) % partitions + salt) % partitions


def _spill_runs(
    texts: Iterator[tuple], words: int, spill_keys: int, partitions: int
) -> Iterator[tuple]:
    counters: dict[str, _PhraseCounter] = defaultdict(partial(_PhraseCounter, words))
    compress = zstandard.ZstdCompressor(1).compress

    def spill(lang: str) -> Iterator[tuple]:
        for partition, (phrases, counts) in counters.pop(lang).spill(partitions):
            lengths = pc.binary_length(phrases).to_numpy().astype(np.uint32)
            data = phrases.buffers()[2].slice(0, lengths.sum())
            yield partition, lang, compress(data), compress(lengths), compress(counts)
        pa.default_memory_pool().release_unused()

    for lang, chunk, lookahead in _chunk_texts(
        texts, min(_CHUNK_BYTES, 2 ** (63 // words - 1)), words - 1
    ):
        counters[lang].add(chunk, lookahead)
        if counters[lang].is_short_of_ids():
            yield from spill(lang)
        while sum(counter.size for counter in counters.values()) > spill_keys:
            yield from spill(
                max(counters, key=lambda language: counters[language].size)
            )
    for lang in list(counters):
        yield from spill(lang)


def _chunk_texts(
    texts: Iterator[tuple], size: int, overlap: int
) -> Iterator[tuple[str, bytes, bytes]]:
    """Yield (lang, chunk, lookahead) tuples of normalized text.

    Each chunk holds about `size` bytes in one language, and its lookahead holds up to `overlap`
    following words. Short texts are concatenated and long ones are split at word boundaries.
    """
    lookahead_pattern = re.compile(rb"(?: +[^ \n]+){0,%d}" % overlap)
    buffers = defaultdict(bytearray)
    buffered_bytes = 0

    def flush_buffer(lang: str) -> Iterator[tuple[str, bytes, bytes]]:
        text = bytes(buffers.pop(lang)).translate(_NORMALIZATION_TABLE)
        start = 0
        while start < len(text):
            end = _REST_OF_WORD.match(text, start + size).end()
            yield lang, text[start:end], lookahead_pattern.match(text, end)[0]
            start = end

    for lang, text in texts:
        buffers[lang] += text + b"\n"
        buffered_bytes += len(text) + 1
        while buffered_bytes > 8 * size:
            largest_lang = max(buffers, key=lambda language: len(buffers[language]))
            buffered_bytes -= len(buffers[largest_lang])
            yield from flush_buffer(largest_lang)
    for lang in list(buffers):
        yield from flush_buffer(lang)


def _split_words(text: bytes) -> tuple[pa.Array, np.ndarray]:
    """Return the words of normalized text, each with a trailing space, and their segment ids."""
    data = np.frombuffer(text + b" ", np.uint8)
    is_break = data == ord("\n")
    in_word = ~is_break & (data != ord(" "))
    after_word = np.append(False, in_word[:-1])
    starts, ends = np.flatnonzero(in_word != after_word).reshape(-1, 2).T
    word_bytes = data[in_word | after_word].tobytes().replace(b"\n", b" ")
    return _to_phrase_array(word_bytes, ends + 1 - starts), np.flatnonzero(
        is_break
    ).searchsorted(starts)


def _to_phrase_array(data: bytes | pa.Buffer, lengths: np.ndarray) -> pa.Array:
    offsets = np.append(0, lengths.cumsum(dtype=np.int64))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)


def _merge_partitions(
    rows: Iterator[tuple], min_count: int, merge_keys: int
) -> Iterator[tuple]:
    """Merge each partition's runs incrementally, so memory scales with its distinct phrases."""
    decompress = zstandard.ZstdDecompressor().decompress
    for (_, lang), group in groupby(rows, itemgetter(0, 1)):
        runs, unmerged_keys = [], 0
        for row in group:
            data, lengths, counts = map(decompress, row[2:])
            counts = np.frombuffer(counts, np.int64)
            runs.append(
                (_to_phrase_array(data, np.frombuffer(lengths, np.uint32)), counts)
            )
            unmerged_keys += len(counts)
            if unmerged_keys > max(merge_keys, len(runs[0][1])):
                runs, unmerged_keys = [_merge_runs(runs, 1)], 0
        phrases, counts = _merge_runs(runs, min_count)
        for phrase, total in zip(phrases.to_pylist(), counts.tolist(), strict=True):
            yield lang, phrase[:-1], phrase.count(b" "), total
    pa.default_memory_pool().release_unused()


def _merge_runs(runs: Sequence[SortedRun], min_count: int) -> SortedRun:
    """Merge sorted runs, summing counts per phrase and dropping totals below `min_count`.

    Arrow's stable sort is a merge sort.
    """
    phrases, counts = zip(*runs, strict=True)
    phrases = pa.concat_arrays(phrases)
    counts = np.concatenate(counts)
    order = pc.sort_indices(phrases).to_numpy()
    phrases = phrases.take(order)
    is_new_phrase = pc.not_equal(phrases[1:], phrases[:-1]).to_numpy(
        zero_copy_only=False
    )
    group_starts = np.flatnonzero(np.append(True, is_new_phrase))
    totals = np.add.reduceat(counts[order], group_starts)
    return phrases.take(group_starts[totals >= min_count]), totals[totals >= min_count]
