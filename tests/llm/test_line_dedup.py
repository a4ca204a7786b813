"""Test cuckoo filters and the reversible line index against brute force, using synthetic texts."""

from __future__ import annotations

import random
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest

from covermill.errors import MissingInputError
from covermill.llm import line_dedup
from covermill.llm.cuckoo import KEYS_PER_FILTER, CuckooFilter
from covermill.llm.line_dedup import LineIndex, remove_shared_lines
from tests.llm.support import (
    documents,
    has_clashing_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same, settings

LOWER_CASE = str.maketrans(ascii_uppercase, ascii_lowercase)


def corpus(seed, doc_ids):
    rng = random.Random(0)
    lines = [generate_text(rng, rng.randint(1, 5), "fr") for _ in range(150)]
    rng.seed(seed)
    variants = (str, str.upper, " \t{}\r".format)
    return {
        doc_id: "\n".join(
            rng.choice(variants)(line) for line in rng.choices(lines, k=5)
        )
        for doc_id in doc_ids
    }


def reference_line_dedup(texts):
    owners, results = {}, []
    for doc_id, text in sorted(texts.items()):
        lines, retained_lines = text.split("\n"), []
        for line in lines:
            key = line.strip(" \t\n\v\f\r").translate(LOWER_CASE)
            if len(key) < 10 or owners.setdefault(key, doc_id) == doc_id:
                retained_lines.append(line)
        results.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


def assert_index_matches(index, spark, texts):
    """Assert that deduplication matches the reference and filters hold one entry per shared key."""
    assert_same(
        index.deduplicate(documents(spark, texts.items())), reference_line_dedup(texts)
    )
    slots = [np.frombuffer(row["filter"], "<u2") for row in index.filters.collect()]
    assert sum(map(np.count_nonzero, slots)) == index.shared.count()


@pytest.mark.parametrize("keys", [KEYS_PER_FILTER, 9000], ids=["full", "overfull"])
def test_cuckoo_filter_has_no_false_negatives_and_supports_deletion(keys):
    hashes = np.random.default_rng(1).integers(0, 2**64, keys + 100_000, np.uint64)
    inserted_hashes = hashes[:keys]
    absent_hashes = hashes[keys:]
    cuckoo = CuckooFilter()
    cuckoo.add(inserted_hashes)
    cuckoo = CuckooFilter(cuckoo.to_bytes())
    assert cuckoo.contains(inserted_hashes).all()
    assert cuckoo.contains(absent_hashes).mean() < (
        0.0003 if keys == KEYS_PER_FILTER else 0.02
    )
    cuckoo.remove(inserted_hashes[::2])
    assert cuckoo.contains(inserted_hashes[1::2]).all()
    cuckoo.remove(inserted_hashes[1::2])
    assert cuckoo.to_bytes() == CuckooFilter().to_bytes()
    with pytest.raises(KeyError):
        cuckoo.remove(inserted_hashes[:1])


def test_incremental_upserts_and_deletes_match_full_recompute(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(line_dedup, "KEYS_PER_FILTER", 10)
    texts = corpus(1, range(100, 115))
    initial_index = LineIndex.build(documents(spark, texts.items()))

    batch = corpus(2, [*range(60), 100, 101])
    upserted_index = initial_index.insert(documents(spark, batch.items()))
    assert upserted_index.shards > initial_index.shards
    assert_index_matches(upserted_index, spark, texts | batch)

    deleted_ids = [*range(0, 60, 2), 105, 999]
    remaining_texts = {
        doc_id: text
        for doc_id, text in (texts | batch).items()
        if doc_id not in deleted_ids
    }
    upserted_index.delete(
        documents(spark, [(doc_id, None) for doc_id in deleted_ids])
    ).save(str(tmp_path / "index"))
    reloaded_index = LineIndex.load(spark, str(tmp_path / "index"))
    assert_index_matches(reloaded_index, spark, remaining_texts)

    replayed_index = reloaded_index.insert(documents(spark, batch.items()))
    assert replayed_index.shards == upserted_index.shards
    assert_index_matches(replayed_index, spark, remaining_texts | batch)
    assert_index_matches(initial_index, spark, texts)


def test_line_is_restored_when_owning_document_is_deleted(spark):
    docs = documents(
        spark, [(1, "All rights reserved"), (2, "Own\nall rights reserved ")]
    )
    index = LineIndex.build(docs)
    second_doc_df = docs.where("doc_id = 2")
    assert index.deduplicate(second_doc_df).first().text == "Own"
    restored_df = index.delete(docs.where("doc_id = 1")).deduplicate(second_doc_df)
    assert restored_df.first().text == "Own\nall rights reserved "


def test_load_rejects_incomplete_save(spark, tmp_path):
    with pytest.raises(MissingInputError):
        LineIndex.load(spark, str(tmp_path))


def test_hot_key_filter_lookups_are_spread_across_partitions(spark):
    docs = spark.range(9000).selectExpr(
        "id AS doc_id", "'Same footer\\nOwn line ' || id AS text"
    )
    index = LineIndex.build(docs)
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        candidates_df = index._screen(line_dedup._extract_line_keys(docs, 10))
        partition_ids = candidates_df.selectExpr(
            "spark_partition_id() AS task"
        ).toArrow()["task"]
    assert 9000 <= len(partition_ids) < 9010
    assert max(partition_ids.value_counts().field("counts").to_pylist()) < 0.12 * len(
        partition_ids
    )


def test_handles_edge_case_documents(spark):
    long_text = "\n".join(f"line number {n}" for n in range(50_000))
    rows = [
        (1, None),
        (2, ""),
        *[(3, "only in document 3\nonly in document 3")] * 2,
        (4, "ééééééééé\néééééééééé\n\xa0no-break space\n"),
        (5, "ééééééééé\n\x0béééééééééé\x0c\nÉÉÉÉÉÉÉÉÉÉ\nno-break space\n"),
        (None, "éééééééééé"),
        (6, long_text),
        (7, long_text),
    ]
    deduplicated_df = remove_shared_lines(
        with_conflicting_columns(documents(spark, rows), "n_lines", "keys")
    )
    assert all(map(has_clashing_columns, deduplicated_df.collect()))
    assert_same(
        deduplicated_df.select("doc_id", "text", "n_lines", "n_dropped"),
        [
            (1, None, 1, 0),
            (2, "", 1, 0),
            *[(*rows[2], 2, 0)] * 2,
            (*rows[4], 4, 0),
            (5, "ééééééééé\nÉÉÉÉÉÉÉÉÉÉ\nno-break space\n", 5, 1),
            (*rows[6], 1, 0),
            (6, long_text, 50_000, 0),
            (7, "", 50_000, 50_000),
        ],
    )


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    assert (
        LineIndex.build(empty_df).insert(empty_df).deduplicate(empty_df).collect() == []
    )


def test_query_plan_does_not_grow_with_updates(spark):
    def count_joins(index):
        tables = index.references, index.shared
        return [
            df._jdf.queryExecution().analyzed().toString().count("Join")
            for df in tables
        ]

    texts = corpus(1, range(30))
    index = LineIndex.build(documents(spark, texts.items()))
    for doc_id in (40, 3, 40, 41):
        texts |= (update := corpus(doc_id + len(texts), [doc_id]))
        index = index.insert(documents(spark, update.items(), 1))
        assert count_joins(index) == [1, 1]
    assert_index_matches(index, spark, texts)
