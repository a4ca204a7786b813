"""Tokenize documents and split them into chunks that fit a training sequence."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from covermill.errors import ConfigurationError
from covermill.llm.batches import Batches, split_batches_by_size
from covermill.llm.frames import text_or_empty

TOKEN_DTYPE = np.dtype("<u4")

_CHUNK_BYTES = 2 << 20
_MAX_CACHE_BYTES = 32 << 20
_WORDS_PER_CALL = 256
_SEPARATOR = "^"
_SPACING_PROBE = " It's  two words,\n\n12 (naïve) l'été\t-- x . \r\n?"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ConfigurationError(
            "Name the folder of the tokenizers, or set TOKENIZER_DIR"
        )
    return os.path.join(folder, name)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, max_tokens: int, eos_token_id: int
) -> DataFrame:
    """Tokenize each full text, append `eos_token_id` and split into chunks of up to `max_tokens`.

    Returns doc_id, piece (zero-based chunk index), start (token offset), length and ids, packed as
    little-endian unsigned 32-bit integers. `tokenizer_path` is a `tokenizers` JSON file that is
    read on the driver and broadcast to executors.

    A null or empty text yields one chunk containing `eos_token_id`. Duplicate rows and null doc_ids
    are preserved, other columns are ignored, and empty input returns no rows.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    # Workers reuse broadcast values across tasks, which also preserves the encoder's word cache.
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )
    eos_bytes = np.array([eos_token_id], TOKEN_DTYPE).tobytes()
    bytes_per_chunk = max_tokens * TOKEN_DTYPE.itemsize

    def tokenize_batches(batches: Batches) -> Batches:
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = _CachingEncoder(
                tokenizer_broadcast.value["definition"]
            )
        for batch in split_batches_by_size(batches, "text", _CHUNK_BYTES):
            row_indices, chunk_indices, chunks = [], [], []
            for row_index, ids in enumerate(
                tokenizer_broadcast.value["encoder"].encode(batch["text"])
            ):
                ids += eos_bytes
                for chunk_index, start in enumerate(
                    range(0, len(ids), bytes_per_chunk)
                ):
                    row_indices.append(row_index)
                    chunk_indices.append(chunk_index)
                    chunks.append(ids[start : start + bytes_per_chunk])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": pa.array(chunk_indices, pa.int32()),
                    "ids": chunks,
                }
            )

    return (
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
        .mapInArrow(tokenize_batches, "doc_id long, piece int, ids binary")
        .selectExpr(
            "doc_id",
            "piece",
            f"bigint(piece) * {max_tokens} AS start",
            f"length(ids) div {TOKEN_DTYPE.itemsize} AS length",
            "ids",
        )
    )


class _CachingEncoder:
    """Produces the same ids as its tokenizer, caching them per word if it ignores whitespace."""

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()
        self._separator = self._ask(_SEPARATOR)
        self._by_word = len(self._separator) == TOKEN_DTYPE.itemsize and (
            self._ask(_SPACING_PROBE)
            == b"".join(map(self._ask, _SPACING_PROBE.split()))
        )

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Return the packed token ids of each text."""
        if not self._by_word:
            return map(self._ask, texts.to_pylist())
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.values.dictionary_encode()
        ids = self._word_ids(dict_encoded.dictionary).take(dict_encoded.indices)
        ids_per_text = pa.ListArray.from_arrays(words.offsets, ids)
        return iter(pc.binary_join(ids_per_text, b"").to_pylist())

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct words, using an Arrow cache a fifth the size of a dict."""
        positions = pc.index_in(self._known["word"], value_set=words)
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        batches = (
            new_words.slice(i, _WORDS_PER_CALL)
            for i in range(0, len(new_words), _WORDS_PER_CALL)
        )
        new_ids = (
            ids
            for batch in batches
            for ids in self._ask_together(batch.to_numpy(False).tolist())
        )
        new_entries = pa.table(
            [new_words, pa.array(new_ids, pa.binary())], schema=self._known.schema
        )
        id_arrays = [
            *self._known["ids"].filter(positions.is_valid()).chunks,
            *new_entries["ids"].chunks,
        ]
        if self._known.nbytes + new_entries.nbytes <= _MAX_CACHE_BYTES:
            self._known = pa.concat_tables([self._known, new_entries])
        return pa.concat_arrays(id_arrays).take(
            np.argsort(np.append(hit_indices, miss_indices))
        )

    def _ask_together(self, words: list[str]) -> list[bytes]:
        """Encode words in one tokenizer call, or one by one if any contains the separator token."""
        packed = self._ask(f" {_SEPARATOR} ".join(words)) + self._separator
        tokens = np.frombuffer(packed, TOKEN_DTYPE)
        ends = (np.flatnonzero(tokens == tokens[-1]) * TOKEN_DTYPE.itemsize).tolist()
        if len(ends) != len(words):
            return [self._ask(word) for word in words]
        starts = [0, *(end + TOKEN_DTYPE.itemsize for end in ends[:-1])]
        return [packed[start:end] for start, end in zip(starts, ends, strict=True)]

    def _ask(self, text: str) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.asarray(array("I", encoding.ids), TOKEN_DTYPE).tobytes()
