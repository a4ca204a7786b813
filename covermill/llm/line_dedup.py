"""Incremental, reversible line-level deduplication across documents."""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.errors import MissingInputError
from covermill.llm.batches import Batches, split_batches_by_size, split_batches_by_key
from covermill.llm.cuckoo import KEYS_PER_FILTER, CuckooFilter
from covermill.llm.frames import enrich_from_lookup, text_or_empty
from covermill.operators.joins import lookup_join
from covermill.sources.files import Folder, escape_glob
from covermill.workspace import stage

_TABLES = ("references", "shared", "filters")
_SETTINGS_FILE = "_index.json"
# Salting factor: each task probes at most about 1 / _LANES of all references to shared lines.
_LANES = 512


@dataclass(frozen=True)
class _MergeOnReadTable:
    """A large immutable base table with two small delta tables: deleted keys and inserted rows."""

    base: DataFrame
    withdrawn: DataFrame | None = None
    added: DataFrame | None = None

    def rows(self) -> DataFrame:
        """Return the merged rows. The query plan does not grow with the number of updates."""
        if self.withdrawn is None:
            return self.base
        return _anti_join(self.base, self.withdrawn).unionByName(self.added)

    def replace(self, keys_df: DataFrame, rows: DataFrame) -> _MergeOnReadTable:
        """Return a table where `rows` replaces all rows matching `keys_df`. Both must be staged."""
        if self.withdrawn is None:
            return _MergeOnReadTable(self.base, keys_df, rows)
        added_df = _anti_join(self.added, keys_df).unionByName(rows).hint("rebalance")
        return _MergeOnReadTable(
            self.base, stage(self.withdrawn.union(keys_df).distinct()), stage(added_df)
        )


@dataclass(frozen=True)
class LineIndex:
    """An inverted index from lines to the documents that contain them.

    Texts are split on line feeds. Each line is normalized into a key by trimming ASCII whitespace
    (space, and tab through carriage return) and lowercasing A to Z. Keys of at least `min_chars`
    code points are indexed by their 128-bit hash:

    - `references` has one row per key and doc_id;
    - `shared` has the exact document count and owner (lowest doc_id) of each multi-document key;
    - `filters` has one cuckoo filter per shard of the shared keys. The filters prune unshared
      lines, usually the majority, before the join with the exact table.

    A key is added to its filter when its reference count reaches two and removed when it drops
    below two, which makes filter deletions safe. The index is immutable: `insert` and `delete`
    return a new index equivalent to a full rebuild from the remaining documents.

    Rows with the same doc_id are treated as one document. Rows with a null doc_id are not indexed
    and keep all their lines. Null or empty text counts as one empty line. Any input may be empty.
    """

    _references: _MergeOnReadTable
    _shared: _MergeOnReadTable
    filters: DataFrame
    shards: int
    min_chars: int

    @property
    def references(self) -> DataFrame:
        """The key and doc_id of every indexed line."""
        return self._references.rows()

    @property
    def shared(self) -> DataFrame:
        """Each shared key with its `documents` count and its `owner`."""
        return self._shared.rows()

    @classmethod
    def build(cls, docs: DataFrame, min_chars: int = 10) -> LineIndex:
        """Build an index from (doc_id, text) rows. Other columns are ignored."""
        references_df = stage(_extract_line_keys(docs, min_chars).distinct())
        shared_df = stage(_count_references(references_df))
        return cls(
            _MergeOnReadTable(references_df),
            _MergeOnReadTable(shared_df),
            *_build_filters(shared_df),
            min_chars,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LineIndex:
        """Load the index written to `path` by a completed `save`."""
        folder = Folder(spark, path)
        if not folder.names(_SETTINGS_FILE):
            raise MissingInputError(f"No complete line index at {path}")
        *base_dfs, filters_df = (
            spark.read.parquet(escape_glob(f"{path}/{name}")) for name in _TABLES
        )
        return cls(
            *map(_MergeOnReadTable, base_dfs),
            filters_df,
            **json.loads(folder.read_text(_SETTINGS_FILE)),
        )

    def save(self, path: str) -> LineIndex:
        """Write the index to a new directory, compacting its deltas, and return the reloaded index."""
        spark = self.references.sparkSession
        for name in _TABLES:
            getattr(self, name).write.parquet(f"{path}/{name}")
        settings = {"shards": self.shards, "min_chars": self.min_chars}
        Folder(spark, path).create_text(_SETTINGS_FILE, json.dumps(settings))
        return self.load(spark, path)

    def insert(self, docs: DataFrame) -> LineIndex:
        """Upsert documents by doc_id. This is idempotent, so a batch can be replayed."""
        return self._replace(
            docs, stage(_extract_line_keys(docs, self.min_chars).distinct())
        )

    def delete(self, docs: DataFrame) -> LineIndex:
        """Delete documents by doc_id. Each line they own passes to the next lowest doc_id with it."""
        return self._replace(docs, self._references.base.limit(0))

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Remove from each indexed document the shared lines that another document owns.

        Returns all rows and columns, with `text` deduplicated and with n_lines (the original count)
        and n_dropped added or replaced. An owner keeps all its occurrences, and null text stays
        null. Pass the original texts to restore lines whose owner has since been deleted.
        """
        candidates_df = self._screen(_extract_line_keys(docs, self.min_chars))
        duplicate_keys_df = (
            lookup_join(
                candidates_df, self.shared.select("key", "owner"), ["key"], "inner"
            )
            .where("doc_id != owner")
            .groupBy("doc_id")
            .agg(F.collect_set("key").alias("keys"))
        )
        drop_lines_udf = F.arrow_udf(
            _drop_lines, "struct<text: string, n_dropped: long>"
        )

        def build_output_columns(lost: Column) -> dict[str, Column]:
            text = text_or_empty()
            result = drop_lines_udf(
                F.when(lost.isNotNull(), text.cast("binary")), lost["keys"]
            )
            newline_count = F.octet_length(text) - F.octet_length(
                F.replace(text, F.lit("\n"))
            )
            return {
                "text": F.coalesce(result["text"], "text"),
                "n_lines": newline_count.cast("long") + 1,
                "n_dropped": result["n_dropped"],
            }

        return enrich_from_lookup(
            docs,
            duplicate_keys_df,
            {"doc_id": F.col("doc_id").cast("long")},
            build_output_columns,
        )

    def _replace(self, docs: DataFrame, new_refs_df: DataFrame) -> LineIndex:
        """Replace the references of the given documents, recounting only the affected keys."""
        doc_ids_df = stage(
            docs.select(F.col("doc_id").cast("long")).dropna().distinct()
        )
        old_refs_df = lookup_join(self.references, doc_ids_df, ["doc_id"], "left_semi")
        affected_keys_df = stage(
            old_refs_df.unionByName(new_refs_df).select("key").distinct()
        )
        references = self._references.replace(doc_ids_df, new_refs_df)
        affected_refs_df = lookup_join(
            references.rows(), affected_keys_df, ["key"], "left_semi"
        )
        new_shared_df = stage(_count_references(affected_refs_df))
        shared = self._shared.replace(affected_keys_df, new_shared_df)
        if shared.rows().count() > self.shards * KEYS_PER_FILTER:
            return LineIndex(
                references, shared, *_build_filters(shared.rows()), self.min_chars
            )

        old_shared_df = lookup_join(
            self.shared, affected_keys_df, ["key"], "left_semi"
        ).selectExpr("key", "-1 AS step")
        changes_df = (
            old_shared_df.union(new_shared_df.selectExpr("key", "1"))
            .groupBy("key")
            .agg(F.sum("step").alias("step"))
            .where("step != 0")
            .withColumn("shard", _get_shard_id(self.shards))
        )
        filters_df = _apply_filter_updates(
            changes_df.unionByName(self.filters, allowMissingColumns=True)
        )
        return LineIndex(references, shared, filters_df, self.shards, self.min_chars)

    def _screen(self, lines_df: DataFrame) -> DataFrame:
        """Return the (key, doc_id) rows whose key may be shared, according to its cuckoo filter.

        Reference counts estimate each shard's load. To avoid skew, hot shards are salted by `lane`
        and their filter is replicated for each salt value, so a line that appears in every document
        is spread over many tasks.
        """
        total_refs = self.shared.agg(F.sum("documents")).first()[0] or 1
        salt_counts_df = self.shared.groupBy(
            _get_shard_id(self.shards).alias("shard")
        ).agg(F.ceil(F.sum("documents") / total_refs * _LANES).alias("lanes"))
        # Safe to broadcast: load fractions sum to 1, so fewer than _LANES shards can be salted.
        hot_shards_df = F.broadcast(salt_counts_df.where("lanes > 1"))
        replicated_filters_df = self.filters.join(
            hot_shards_df, "shard", "left"
        ).selectExpr(
            "shard",
            "explode(sequence(0, coalesce(lanes, 1) - 1)) AS lane",
            "0 AS asks",
            "filter",
        )
        probes_df = (
            lines_df.withColumn("shard", _get_shard_id(self.shards))
            .join(hot_shards_df, "shard", "left")
            .withColumn("lane", F.expr("pmod(xxhash64(doc_id), coalesce(lanes, 1))"))
            .selectExpr("shard", "lane", "1 AS asks", *lines_df.columns)
        )
        return (
            replicated_filters_df.unionByName(probes_df, allowMissingColumns=True)
            .repartition("shard", "lane")
            .sortWithinPartitions("shard", "lane", "asks")
            .mapInArrow(_probe_filters, "key binary, doc_id long")
        )


def remove_shared_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Index the documents and deduplicate their lines in one call; see `LineIndex`."""
    return LineIndex.build(docs, min_chars).deduplicate(docs)


def _extract_line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the distinct hashed line keys of each row, paired with its doc_id."""

    def hash_lines(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text", 8 << 20):
            keys, counts = [], []
            for text in batch["text"].to_pylist():
                # A code point takes at most four bytes, so long keys don't need to be decoded.
                line_hashes = {
                    xxhash.xxh3_128_digest(key)
                    for key in _keys(text)
                    if len(key) >= 4 * min_chars
                    or len(key.decode(errors="replace")) >= min_chars
                }
                keys += line_hashes
                counts.append(len(line_hashes))
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), counts)
            yield pa.record_batch(
                {"key": pa.array(keys, pa.binary()), "doc_id": doc_ids}
            )

    texts = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    return texts.where("doc_id IS NOT NULL").mapInArrow(
        hash_lines, "key binary, doc_id long"
    )


def _keys(text: bytes) -> Iterator[bytes]:
    """Normalize each line into a key. On bytes, `lower` and `strip` are ASCII-only, as required."""
    return map(bytes.strip, text.lower().split(b"\n"))


def _drop_lines(texts: pa.Array, lost: pa.Array) -> pa.Array:
    """Remove lines whose key is in `lost`, returning the remaining text and dropped line count.

    Rows with no keys to remove get a null text and a count of 0.
    """
    cleaned_texts = [None] * len(texts)
    dropped_counts = np.zeros(len(texts), np.int64)
    for row, keys in enumerate(lost.to_pylist()):
        if keys:
            text, keys = texts[row].as_py(), set(keys)
            lines = text.split(b"\n")
            hashes = map(xxhash.xxh3_128_digest, _keys(text))
            retained_lines = [
                line for line, key in zip(lines, hashes, strict=True) if key not in keys
            ]
            cleaned_texts[row], dropped_counts[row] = b"\n".join(retained_lines), len(
                lines
            ) - len(retained_lines)
    columns = [
        pa.array(cleaned_texts, pa.binary()).view(pa.string()),
        pa.array(dropped_counts),
    ]
    return pa.StructArray.from_arrays(columns, ["text", "n_dropped"])


def _anti_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    return lookup_join(rows, keys_df, keys_df.columns, "left_anti")


def _count_references(references_df: DataFrame) -> DataFrame:
    agg_exprs = [F.count("*").alias("documents"), F.min("doc_id").alias("owner")]
    return references_df.groupBy("key").agg(*agg_exprs).where("documents > 1")


def _get_shard_id(shards: int) -> Column:
    return F.pmod(F.xxhash64("key"), F.lit(shards))


def _build_filters(shared_df: DataFrame) -> tuple[DataFrame, int]:
    """Return cuckoo filters for all shared keys and the shard count, sized for 50% growth."""
    shards = 1 + int(1.5 * shared_df.count() / KEYS_PER_FILTER)
    rows = shared_df.selectExpr("key", "1L AS step", "binary(NULL) AS filter")
    return (
        _apply_filter_updates(rows.withColumn("shard", _get_shard_id(shards))),
        shards,
    )


def _apply_filter_updates(rows: DataFrame) -> DataFrame:
    """Apply inserts (`step` 1) and deletes (`step` -1) to each shard's existing or new `filter`."""

    def update_shard_filter(shard: pa.Table) -> pa.Table:
        cuckoo_filter = CuckooFilter(*shard["filter"].drop_null().to_pylist())
        deltas = shard["step"].fill_null(0).to_numpy()
        cuckoo_filter.remove(_to_filter_hashes(shard["key"].filter(deltas < 0)))
        cuckoo_filter.add(np.sort(_to_filter_hashes(shard["key"].filter(deltas > 0))))
        return pa.table(
            {"shard": shard["shard"][:1], "filter": [cuckoo_filter.to_bytes()]}
        )

    return stage(
        rows.groupBy("shard").applyInArrow(
            update_shard_filter, "shard long, filter binary"
        )
    )


def _probe_filters(batches: Batches) -> Batches:
    """Yield the probe rows whose key may be in their shard's filter.

    Within each (shard, lane), the filter row must precede the probe rows. A shard with no filter
    has no shared keys.
    """
    loaded_shard, cuckoo_filter = None, None
    for (shard, _, is_probe), batch in split_batches_by_key(
        batches, "shard", "lane", "asks"
    ):
        if not is_probe:
            loaded_shard = shard
            cuckoo_filter = CuckooFilter(batch["filter"][0].as_py())
        elif shard == loaded_shard:
            is_candidate = cuckoo_filter.contains(_to_filter_hashes(batch["key"]))
            yield batch.select(["key", "doc_id"]).filter(is_candidate)


def _to_filter_hashes(keys: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the first 64 bits of each key."""
    return np.frombuffer(b"".join(keys.to_numpy(zero_copy_only=False)), "<u8")[::2]
