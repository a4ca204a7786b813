"""Detect near-duplicate documents by the weighted Jaccard similarity of their word shingles."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import pairwise
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from covermill.llm.bagminhash import bag_minhash, build_shingle_multisets
from covermill.llm.batches import Batches, split_batches_by_size
from covermill.llm.frames import text_or_empty
from covermill.llm.linking import get_cluster_members, cluster_within_buckets, with_root
from covermill.operators.joins import sort_merge_lookup_join
from covermill.workspace import stage

# Small enough for the signature arrays to fit in the CPU cache.
_CHUNK_BYTES = 256 << 10
# When sizing blocks, a long text counts as one extra document per this many bytes.
_BYTES_PER_WEIGHT = 8192


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 32,
    band_size: int = 6,
    block_docs: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return doc_id, class_id (the lowest doc_id in its connected component) and kept for each row.

    Documents match if the weighted Jaccard similarity of their shingle multisets (the sum of
    minimum counts over the sum of maximum counts) is at least `threshold`. Case and spacing are
    ignored, and in scripts without spaces each character is treated as a word.

    1. Deduplicate documents with identical multisets, so exact duplicates add no further cost.
    2. Split BagMinHash signatures into `bands` LSH bands and bucket documents by band value.
    3. Form candidate clusters from documents in a bucket whose full signatures are similar enough.
    4. Verify candidates by comparing the exact multisets. Only these texts are read again.

    Pairs below the threshold never match. With the defaults, the false negative rate is about 1 in
    5,000 at the threshold and under 1 in a million at 0.85. Large buckets and candidate clusters
    are compared in blocks of `block_docs` without losing matches. Large groups that only share a
    template are pruned by prefix filtering on their rarest shingles rather than compared pairwise.

    A text shorter than a shingle forms a single shingle, so null, empty and blank texts are all
    duplicates. Rows that share a doc_id are one document, which can match on any of its texts. Rows
    with a null doc_id never match, have a null class_id and are kept. Other columns are ignored,
    and empty input returns no rows.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("id"), text_or_empty().alias("payload")
    )
    signature_size = bands * band_size
    sketches = stage(
        texts.mapInArrow(
            partial(
                _compute_signatures, width=shingle_words, size=signature_size, seed=seed
            ),
            "doc_id long, digest binary, bytes long, signature binary",
        )
    )
    unique_sketches = stage(
        sketches.where("doc_id IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("id"),
            F.max("bytes").alias("bytes"),
            F.min("signature").alias("signature"),
        )
    )

    lsh_buckets = unique_sketches.selectExpr(
        "id", "signature", f"explode(sequence(0, {bands - 1})) AS band"
    ).selectExpr(
        f"xxhash64(band, substring(signature, band * {band_size} + 1, {band_size})) AS bucket",
        "id",
        "1 AS weight",
    )
    # Four standard deviations below the expected number of matching components at the threshold.
    min_matches = signature_size * threshold - 4 * sqrt(
        signature_size * threshold * (1 - threshold)
    )
    regroup = partial(
        _find_edges_by_prefix_filter, width=shingle_words, threshold=threshold
    )
    candidate_clusters = cluster_within_buckets(
        lsh_buckets,
        unique_sketches.selectExpr("id", "signature AS payload"),
        partial(_make_signature_comparator, least_agreeing=min_matches),
        block_docs,
        partial(regroup, texts=texts),
    )

    weights = unique_sketches.selectExpr(
        "id", f"1 + bytes div {_BYTES_PER_WEIGHT} AS weight"
    )
    candidates = stage(
        sort_merge_lookup_join(
            get_cluster_members(candidate_clusters), weights, ["id"], "inner"
        )
    )
    candidate_texts = _lookup_texts(candidates, texts)
    clusters = cluster_within_buckets(
        candidates,
        candidate_texts,
        partial(_make_overlap_comparator, width=shingle_words, threshold=threshold),
        block_docs,
        partial(regroup, texts=candidate_texts),
    )
    with_canonical_ids = sort_merge_lookup_join(
        sketches, unique_sketches.select("digest", "id"), ["digest"]
    )
    return with_root(with_canonical_ids, clusters).selectExpr(
        "doc_id",
        "nvl2(doc_id, root, NULL) AS class_id",
        "coalesce(doc_id = root, true) AS kept",
    )


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Return the rows that `cluster_near_duplicates` marks as kept, preserving all columns."""
    duplicates = stage(
        cluster_near_duplicates(docs, **options).where("NOT kept").select("doc_id")
    )
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def _compute_signatures(batches: Batches, width: int, size: int, seed: int) -> Batches:
    """Yield each text's multiset digest, byte length and signature (one byte per component)."""
    for batch in split_batches_by_size(batches, "payload", _CHUNK_BYTES):
        multisets = build_shingle_multisets(batch["payload"], width)
        entries = np.stack(
            [multisets.elements, multisets.counts.astype(np.uint64)], axis=1
        )
        spans = pairwise(multisets.offsets.tolist())
        yield pa.record_batch(
            {
                "doc_id": batch["id"],
                "digest": [
                    xxhash.xxh3_128_digest(entries[start:end]) for start, end in spans
                ],
                "bytes": pc.binary_length(batch["payload"]).cast(pa.int64()),
                "signature": list(
                    map(bytes, bag_minhash(multisets, size, seed).astype(np.uint8))
                ),
            }
        )


def _lookup_texts(items: DataFrame, texts: DataFrame) -> DataFrame:
    return stage(texts.join(items.select("id"), "id", "left_semi").distinct())


def _find_edges_by_prefix_filter(
    items: DataFrame, texts: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Return edges that connect all similar texts with different roots, using prefix filtering.

    Each text's shingles are ordered from rarest to most frequent. A pair's overlap is bounded by
    the suffix size (`rest`) of either text from their first common shingle, so that shingle must
    fall in a prefix of both texts, and in a stricter prefix of the shorter one (Xiao et al.,
    "Efficient Similarity Joins for Near Duplicate Detection", 2008). Template shingles sort last,
    so they only connect true near duplicates.
    """

    def explode_shingles(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "payload", _CHUNK_BYTES):
            elements, counts, offsets = build_shingle_multisets(batch["payload"], width)
            row_indices = np.repeat(np.arange(len(batch)), np.diff(offsets))
            yield pa.record_batch(
                {
                    **{
                        name: batch[name].take(row_indices)
                        for name in ("id", "version", "root")
                    },
                    "size": np.add.reduceat(counts, offsets[:-1])[row_indices],
                    "shingle": elements.view(np.int64),
                    "times": counts,
                }
            )

    schema = "id long, version long, root long, size long, shingle long, times long"
    shingles = (
        sort_merge_lookup_join(_lookup_texts(items, texts), items, ["id"], "inner")
        .withColumn("version", F.xxhash64("payload"))
        .mapInArrow(explode_shingles, schema)
    )
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.expr("min(root) < max(root) AS crosses"))
        .where("crosses")
    )
    frequency_window = Window.partitionBy("id", "version").orderBy(
        F.desc("holders"), "shingle"
    )
    probe_prefixes = stage(
        sort_merge_lookup_join(shingles, stage(shared_shingles), ["shingle"], "inner")
        .select(
            "id", "shingle", "size", F.sum("times").over(frequency_window).alias("rest")
        )
        .where(F.expr("rest / size") >= threshold)
    )
    index_prefixes = probe_prefixes.where(
        F.expr("rest / (2 * size - rest)") >= threshold
    )
    anchors = index_prefixes.groupBy("shingle").agg(F.min("id").alias("anchor"))
    return (
        sort_merge_lookup_join(probe_prefixes, anchors, ["shingle"], "inner")
        .select("id", "anchor")
        .distinct()
    )


def _make_signature_comparator(signatures: pa.Array, least_agreeing: float) -> Callable:
    matrix = np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(
        len(signatures), -1
    )
    return (
        lambda row, candidates: (matrix[candidates] == matrix[row]).sum(axis=1)
        >= least_agreeing
    )


def _make_overlap_comparator(texts: pa.Array, width: int, threshold: float) -> Callable:
    elements, counts, offsets = build_shingle_multisets(texts, width)
    vocabulary, codes = np.unique(elements, return_inverse=True)
    totals = np.add.reduceat(counts, offsets[:-1])

    def is_similar(row: int, candidates: np.ndarray) -> np.ndarray:
        row_slice = slice(offsets[row], offsets[row + 1])
        row_counts = np.zeros(len(vocabulary), counts.dtype)
        row_counts[codes[row_slice]] = counts[row_slice]
        overlap = np.add.reduceat(np.minimum(row_counts[codes], counts), offsets[:-1])[
            candidates
        ]
        return overlap / (totals[row] + totals[candidates] - overlap) >= threshold

    return is_similar
