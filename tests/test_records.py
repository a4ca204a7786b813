"""Tests for splitting multiline CSV files. All data, including malformed input, is synthetic."""

from __future__ import annotations

import csv
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from covermill.errors import SchemaError
from covermill.schemas import to_ddl
from covermill.sources import records
from covermill.sources.delimited import CSV_OPTIONS, read_delimited
from tests import support
from tests.support import assert_same, get_final_plan

SCHEMA = {"n": "int", "a": "string", "b": "string"}


def use_small_splits(spark, size):
    split_conf = {
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.files.openCostInBytes": "0",
    }
    return support.settings(
        spark, {**split_conf, "spark.sql.execution.arrow.maxRecordsPerBatch": "97"}
    )


def count_nonempty_partitions(df):
    return df.selectExpr("spark_partition_id()").distinct().count()


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.tuples(st.booleans(), st.booleans()), min_size=1, max_size=12))
def test_vectorized_quote_tracking_matches_sequential_scan(transitions):
    initial_states = np.array([[False], [True]])
    record_starts, end_states = records._track_quote_state(
        -1, initial_states, np.arange(len(transitions)), *np.array(transitions).T
    )
    for state_idx, in_quotes in enumerate([False, True]):
        record_start = -1
        for line_idx, next_states in enumerate(transitions):
            record_start = record_start if in_quotes else line_idx
            in_quotes = next_states[in_quotes]
            assert (
                record_starts[state_idx, line_idx],
                end_states[state_idx, line_idx],
            ) == (record_start, in_quotes)


@pytest.mark.parametrize("sep", [",", "|"])
def test_multiline_csv_with_unescaped_quotes_is_split_and_matches_spark(
    spark, tmp_path, sep
):
    rng = random.Random(1)
    # Some quoted values look like full records, so a line alone does not reveal its quote state.
    fragments = [
        "x",
        " ",
        sep,
        "\n",
        "\n\n",
        '""',
        f"\n7{sep}a{sep}b\n",
        f'{sep}""',
        "é",
    ]
    raw_fields = [
        "",
        "plain",
        '17" rim',
        'a""b',
        ' "padded',
        '6 ft 2"',
        '"a\n17" rim"',
        '"a"b',
    ]

    def generate_field():
        quoted = '"x' + "".join(rng.choices(fragments, k=rng.randint(0, 5))) + '"'
        return rng.choice([quoted, rng.choice(raw_fields)])

    lines = [
        sep.join(SCHEMA),
        *(
            sep.join([str(n), generate_field(), generate_field()])
            for n in range(20_000)
        ),
    ]
    (tmp_path / "one.csv").write_text("\n".join(lines), encoding="utf-8")
    multiline_reader = spark.read.options(
        **CSV_OPTIONS, sep=sep, multiLine=True, mode="FAILFAST"
    )
    expected_df = multiline_reader.schema(to_ddl(SCHEMA)).csv(str(tmp_path))
    with use_small_splits(spark, "16k"):
        df = read_delimited(spark, str(tmp_path), SCHEMA, sep)
        assert (
            count_nonempty_partitions(records._read_blocks(spark, [str(tmp_path)], sep))
            > 20
        )
        assert (
            count_nonempty_partitions(df) > 8
            and count_nonempty_partitions(expected_df) == 1
        )
    assert df.count() == 20_000
    assert_same(df, expected_df)


def test_reads_values_spanning_splits_in_multiple_files(spark, tmp_path):
    long_value = "".join(f"{n},no quote,here\r\n" for n in range(4000))
    rows = [
        (1, "first", long_value),
        (2, "\n", '"'),
        (3, None, "a\rb"),
        (4, long_value + '"', "last\r"),
    ]
    for name in ("a b", "c [d]"):
        with (tmp_path / f"{name}.csv").open(
            "w", encoding="utf-8-sig", newline=""
        ) as file:
            csv.writer(file).writerows([SCHEMA, *rows[:2], (), *rows[2:]])
    with use_small_splits(spark, "24k"):
        assert_same(read_delimited(spark, str(tmp_path), SCHEMA), 2 * rows)


def test_unescaped_quote_alone_does_not_trigger_shuffle(spark, tmp_path):
    lines = ["n,a,b", *(f"{n},a,b" for n in range(20_000)), '0,17" rim,"fine, too"']
    (tmp_path / "one.csv").write_text("\n".join(lines))
    with use_small_splits(spark, "16k"):
        df = read_delimited(spark, str(tmp_path), SCHEMA)
        assert count_nonempty_partitions(df) > 8 and "Exchange" not in get_final_plan(
            df
        )
    assert df.where("a = '17\" rim'").count() == 1


@pytest.mark.parametrize(
    ("text", "fault"),
    [
        ('n,a,b\n1,a,"never closed\n2,a,b\n', "ends inside a quoted value"),
        ('n,a,b\r1,a,"two\rlines"\r', "without a line feed"),
        ('n,b,a\n1,a,"two\nlines"\n', "another header"),
    ],
)
def test_rejects_file_with_ambiguous_records(spark, tmp_path, text, fault):
    (tmp_path / "1.csv").write_text("n,a,b\n")
    (tmp_path / "2.csv").write_text(text, newline="")
    with pytest.raises(SchemaError, match=f"2.csv .*{fault}"):
        read_delimited(spark, str(tmp_path), SCHEMA)


def test_malformed_value_in_multiline_record_raises(spark, tmp_path):
    (tmp_path / "1.csv").write_text('n,a,b\nmany,a,"two\nlines"\n')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_delimited(spark, str(tmp_path), SCHEMA).collect()
