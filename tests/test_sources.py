"""Tests for reading inputs and publishing outputs. The malformed files are synthetic."""

from __future__ import annotations

import csv
import random
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pytest

from covermill.errors import MissingInputError, SchemaError
from covermill.operators.reshape import create_literal_df
from covermill.plans.upkeep import compact_table
from covermill.schemas import to_ddl
from covermill.sources.delimited import read_delimited, write_csv
from covermill.sources.stored import StoredTable, write_report_set
from covermill.sources.tables import read_table
from tests.support import (
    add_file,
    assert_same,
    count_scanned_rows,
    capture_scans,
    settings,
    stopping_at_write,
)


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_literal_df(
        spark, rows, "key string, value int"
    ).coalesce(1)


def test_read_table_casts_to_schema_and_keeps_extra_columns(spark, tmp_path):
    arrow_table = pa.table({"note": ["x"], "counts": [3.0], "policy_id": ["7"]})
    add_file(tmp_path, "pricing_watch", arrow_table)
    assert read_table(spark, str(tmp_path), "pricing_watch").collect() == [("x", 3, 7)]


def test_read_table_supports_catalog_source(spark):
    spark.sql("SELECT 7 AS policy_id, 3 AS counts").createOrReplaceGlobalTempView(
        "pricing_watch"
    )
    df = read_table(
        spark, "catalog:global_temp", "pricing_watch", ["counts"], "policy_id = 7"
    )
    assert (df.dtypes, df.collect()) == ([("counts", "bigint")], [(3,)])


def test_missing_input_column_raises(spark, tmp_path):
    add_file(tmp_path, "pricing_watch", pa.table({"policy_id": [7]}))
    with pytest.raises(SchemaError, match="lacks required columns: counts"):
        read_table(spark, str(tmp_path), "pricing_watch")


def test_missing_input_table_raises(spark, tmp_path):
    with pytest.raises(MissingInputError, match="claims.parquet"):
        read_table(spark, str(tmp_path), "claims")
    (tmp_path / "_SUCCESS").touch()
    with pytest.raises(MissingInputError):
        read_delimited(spark, str(tmp_path), {"a": "int"})


@pytest.mark.parametrize("sep", [",", ";"])
def test_csv_round_trip(spark, tmp_path, sep):
    schema = {
        "text": "string",
        "at": "timestamp_ntz",
        "day": "date",
        "money": "decimal(12,2)",
    }
    texts = [
        " a ",
        '"',
        'a,"b";c',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\\",
        "#a",
        "é€😀" * 20_000,
        "null",
    ]
    other_fields = (
        datetime(2023, 3, 26, 2, 30, 0, 1),
        date(1900, 1, 1),
        Decimal("-0.01"),
    )
    records = [
        *((text, *other_fields) for text in texts),
        (None, *other_fields),
        ("last", None, None, None),
    ]
    write_csv(
        create_literal_df(spark, records, to_ddl(schema)), str(tmp_path / "out"), sep
    )
    assert_same(read_delimited(spark, str(tmp_path / "out"), schema, sep), records)


def test_reads_single_line_and_multiline_csv_files_together(spark, tmp_path):
    single_line_records = [(n, f'say "{n}", twice') for n in range(20_000)]
    multiline_records = [(-n, "two\nlines") for n in range(1, 10_000)]
    for name, records in (
        ("plain file", single_line_records),
        ("broken", multiline_records),
    ):
        with (tmp_path / f"{name}.csv").open("w", newline="") as file:
            csv.writer(file).writerows([("n", "text"), *records])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        df = read_delimited(spark, str(tmp_path), {"n": "int", "text": "string"})
        assert_same(df, single_line_records + multiline_records)
        assert (
            df.where("n >= 0").selectExpr("spark_partition_id()").distinct().count()
            >= 8
        )


def test_published_report_round_trip_is_lossless(spark, tmp_path):
    rng, alphabet = random.Random(1), "\"',;#\\ \t\r\n\0\ufeff\u2028aé😀"

    def generate_text():
        return rng.choice(
            [None, *("".join(rng.choices(alphabet, k=length)) for length in range(5))]
        )

    def generate_number():
        return rng.random() * 10.0 ** rng.randint(-300, 300)

    records = [
        (generate_text(), generate_number(), generate_text(), generate_text())
        for _ in range(5000)
    ]
    df = create_literal_df(spark, records, "a string, x double, b string, c string")
    assert Counter(write_report_set(df, str(tmp_path)).collect()) == Counter(records)


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("﻿b;;a\r\n1,5;0;x\r\n?;1;\r\n", encoding="utf-8")
    df = read_delimited(spark, str(tmp_path), {"a": "string", "b": "double"}, ";", ",")
    assert_same(df, [("x", 1.5), (None, None)])
    with pytest.raises(SchemaError, match="lacks required columns: c"):
        read_delimited(spark, str(tmp_path), {"c": "int"}, ";")


@pytest.mark.parametrize(
    "second", ["b,a\n1,2\n", "a,b\n1,many\n"], ids=["header", "value"]
)
def test_malformed_csv_file_raises(spark, tmp_path, second):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text(second)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_delimited(spark, str(tmp_path), {"a": "int", "b": "int"}).collect()


def test_table_replace_is_atomic(spark, tmp_path, pairs):
    table = StoredTable(spark, str(tmp_path / "a [b]"))
    with pytest.raises(MissingInputError):
        table.read()
    first_version_df = table.replace(pairs(("a", 1))).read()
    with stopping_at_write(1):
        table.replace(pairs(("b", 2)))
    assert_same(table.read(), [("a", 1)])
    assert_same(table.replace(pairs(("c", 3))).read(), [("c", 3)])
    assert_same(first_version_df, [("a", 1)])
    assert [path[-1] for path in table.versions.superseded()] == ["1", "2"]


def test_named_batch_append_is_idempotent(spark, tmp_path, pairs):
    table = StoredTable(spark, str(tmp_path))
    for batch_name in ("a/*", "b", "a/*"):
        table.append(pairs((batch_name, 1)), batch_name)
    assert_same(table.read(), [("a/*", 1), ("b", 1)])


def test_upsert_replaces_all_rows_for_key(spark, tmp_path, pairs):
    table = StoredTable(spark, str(tmp_path), key=["key"])
    table.upsert(pairs(("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)))
    table.upsert(pairs(("a", 6), ("b", 7), (None, 8)))
    table.upsert(pairs(("b", 9)))
    expected = [("a", 6), ("b", 9), ("c", 4), (None, 8)]
    assert_same(StoredTable(spark, str(tmp_path)).read(), expected)
    assert_same(compact_table(spark, str(tmp_path)), expected)
    assert_same(table.upsert(pairs((None, 10))).read(), [*expected[:3], (None, 10)])
    assert len(table.paths()) == 2


def test_read_around_returns_rows_matching_batch_keys(spark, tmp_path, pairs):
    table = StoredTable(spark, str(tmp_path), key=["key"])
    batch_df = pairs(("a", 2), ("z", 2), (None, 2))
    assert table.upsert(pairs()).read_around(batch_df).isEmpty()
    table.upsert(
        pairs(*((key, 1) for key in (*"abcdefghijklmnopqrstuvwxyz", None)))
    ).upsert(batch_df)
    assert_same(table.read_around(batch_df), batch_df)
    assert table.read_around(pairs()).isEmpty()


@pytest.mark.parametrize(("keys", "share"), [(50, 0.1), (1000, 0.9), (5000, 1)])
def test_read_around_prunes_scan_for_scattered_keys(spark, tmp_path, keys, share):
    df = spark.range(60_000).selectExpr("md5(string(id)) AS key", "id")
    table = StoredTable(spark, str(tmp_path), key=["key"])
    batch_df = df.where(f"id < {keys}")
    with capture_scans(spark) as scans:
        candidate_rows = table.upsert(df).read_around(batch_df).collect()
    assert set(batch_df.collect()) <= set(candidate_rows)
    assert 0 < count_scanned_rows(scans, tmp_path.name) <= share * 60_000


def test_hot_key_is_written_by_multiple_tasks(spark, tmp_path):
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, 7, id) AS key", "id")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        stored_df = StoredTable(spark, str(tmp_path), key=["key"]).upsert(df).read()
    assert (
        stored_df.where("key = 7").selectExpr("input_file_name()").distinct().count()
        >= 3
    )


def test_upserts_do_not_rewrite_data_until_compaction(spark, tmp_path):
    def make_batch(batch_id, key_range):
        value_expr = f"sha2(string(id + {batch_id}), 256) AS value"
        return spark.range(*key_range, numPartitions=1).selectExpr("id", value_expr)

    table = StoredTable(spark, str(tmp_path), key=["id"])
    table.upsert(make_batch(0, (0, 20_000)))
    for batch_id in range(1, 51):
        table.upsert(make_batch(batch_id, (batch_id, batch_id + 2)))
    assert spark.read.parquet(str(tmp_path)).count() == 20_100
    latest_value_expr = "sha2(string(id + if(id > 51, 0, least(id, 50))), 256) AS value"
    assert_same(table.read(), spark.range(20_000).selectExpr("id", latest_value_expr))
    assert_same(
        table.compact().read(), spark.range(20_000).selectExpr("id", latest_value_expr)
    )
    assert len(table.paths()) == 1


def test_compaction_preserves_all_appended_rows(spark, tmp_path, pairs):
    table = StoredTable(spark, str(tmp_path))
    for batch_id in range(6):
        table.append(pairs(("same", 1)), f"batch {batch_id}")
    assert len(table.compact().paths()) == 1 and table.has("batch 0")
    assert_same(table.read(), [("same", 1)] * 6)


def test_partitioning_supports_multiple_columns_and_nulls(spark, tmp_path, pairs):
    def make_df(note, *rows):
        return pairs(*rows).selectExpr("*", f"'{note}' AS note")

    table = StoredTable(spark, str(tmp_path), partition_by=["key", "value"])
    table.replace_partitions(
        make_df("old", ("a", 1), ("a", None), (None, 1), ("[b]", 2)), []
    )
    compact_table(spark, str(tmp_path))
    table.replace_partitions(make_df("new", ("a", None)), [("a", None), (None, 1)])
    assert_same(table.read(), [("a", 1, "old"), ("a", None, "new"), ("[b]", 2, "old")])


def test_replace_partitions_preserves_other_partitions(spark, tmp_path, pairs):
    table = StoredTable(spark, str(tmp_path), partition_by=["key"])
    table.replace_partitions(
        pairs(("01", 1), ("a=b/c", 2), ("gone", 3)), ["01", "a=b/c", "gone"]
    )
    unchanged_path = table.paths()[0]
    table.replace_partitions(pairs(("a=b/c", 4)), ["a=b/c", "gone"])
    assert_same(table.read(), [("01", 1), ("a=b/c", 4)])
    assert table.paths()[0] == unchanged_path
    assert Path(unchanged_path).name == "key=01"
