"""Tests for domain-agnostic operators: joins, ordering, reshaping and distributions."""

from __future__ import annotations

import random
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from covermill.errors import SchemaError
from covermill.operators import distributions, joins, ordering, reshape
from covermill.operators.profiling import profile_columns
from covermill.operators.reshape import create_literal_df
from tests.support import assert_same, collect_as_dict, collect_sorted_rows, settings

# Disable AQE coalescing so small test tables span multiple partitions, as large ones would.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def keyed(spark):
    return create_literal_df(
        spark, [(1, "a"), (2, "a"), (3, "b"), (4, None)], "id int, key string"
    )


def test_lookup_join_is_null_safe_only_when_requested(spark, keyed):
    lookup_df = create_literal_df(
        spark, [("a", 10), (None, 20)], "code string, value int"
    )
    joined_df = joins.lookup_join(keyed, lookup_df, {"key": "code"})
    assert joined_df.columns == ["id", "key", "value"]
    assert collect_as_dict(joined_df, "id", "value") == {1: 10, 2: 10, 3: None, 4: None}
    assert collect_as_dict(
        joins.lookup_join(keyed, lookup_df, {"key": "code"}, "inner", True),
        "id",
        "value",
    ) == {
        1: 10,
        2: 10,
        4: 20,
    }


def test_lookup_join_rejects_mismatched_key_types(spark, keyed):
    with pytest.raises(SchemaError, match="Cannot join id"):
        joins.lookup_join(keyed, spark.range(3), ["id"])


def test_exists_flag_does_not_duplicate_rows_or_match_nulls(keyed):
    flagged_df = joins.add_exists_flag(keyed, keyed.where("id != 3"), ["key"], "seen")
    assert collect_sorted_rows(flagged_df.where("seen"), "id") == [(1,), (2,)]
    assert collect_sorted_rows(flagged_df.where("NOT seen"), "id") == [(3,), (4,)]


def test_distinct_on_keeps_whole_rows(keyed):
    assert_same(
        ordering.distinct_on(keyed, ["key"], ["id"]), [(1, "a"), (3, "b"), (4, None)]
    )
    assert (
        collect_as_dict(
            ordering.distinct_on(keyed, ["key"], ["id"], last=True), "key", "id"
        )["a"]
        == 2
    )


def test_preceding_aggregates_match_window_when_group_spans_partitions(spark):
    rng = random.Random(3)
    records = [
        (
            rng.choice(["hot", "hot", None, str(n % 40)]),
            n,
            rng.choice([None, *range(-9, n)]),
        )
        for n in range(600)
    ]
    df = create_literal_df(spark, records, "key string, n int, value int")
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("n")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.withColumns(
        {
            "sum": F.sum("value").over(preceding_window),
            "top": F.max("value").over(preceding_window),
        }
    )
    with settings(spark, NO_COALESCE_CONF):
        actual_df = ordering.add_preceding_aggregates(
            df, ["key"], ["n"], {"sum": "value"}, {"top": "value"}
        )
        assert_same(actual_df, expected_df.fillna(0, ["sum"]))


def test_select_columns_prioritizes_included_over_excluded_columns(spark):
    df = create_literal_df(spark, [], "a int, `b.c` int, d int")
    assert reshape.select_columns(df, ["d"], ["a", "d"]).columns == ["d"]
    assert reshape.select_columns(df, ["d"], ["a", "d"], "full").columns == ["d", "b.c"]
    with pytest.raises(SchemaError, match="lacks required columns: e"):
        reshape.select_columns(df, ["e"])


def test_normalize_types_is_idempotent(spark):
    records = [(datetime(2023, 6, 20, 23, 59), "1.5"), (None, "NaN"), (None, "many")]
    df = create_literal_df(spark, records, "at timestamp_ntz, amount string")
    normalized_df = reshape.normalize_types(df, numbers=["amount"])
    assert_same(normalized_df, [(date(2023, 6, 20), 1.5), (None, None), (None, None)])
    assert_same(
        reshape.normalize_types(normalized_df, numbers=["amount"]), normalized_df
    )


def test_frequency_table_with_and_without_nulls(keyed):
    assert_same(
        distributions.frequency_table(keyed, ["key"]), [("a", 2), ("b", 1), (None, 1)]
    )
    non_null_counts_df = distributions.frequency_table(keyed, ["key"], keep_nulls=False)
    assert_same(non_null_counts_df, [("a", 2), ("b", 1)])


def test_describe_by_matches_numpy(spark):
    rng = np.random.default_rng(5)
    groups = {
        "ties": rng.integers(0, 4, 301) + 1e9,
        None: rng.normal(size=1000),
        "two": [1, 4],
    }
    records = [
        (key, float(value)) for key, values in groups.items() for value in values
    ]
    records += [("ties", None), ("one", 7.0), ("none", None)]
    expected = [
        (
            key,
            len(x),
            np.mean(x),
            np.std(x, ddof=1),
            *np.quantile(x, [0, 0.25, 0.5, 0.75, 1]),
        )
        for key, x in groups.items()
    ]
    expected += [("one", 1, 7.0, None, *[7.0] * 5), ("none", 0, *[None] * 7)]
    with settings(spark, NO_COALESCE_CONF):
        df = create_literal_df(spark, records, "key string, value double")
        assert_same(distributions.describe_by(df, ["key"], "value"), expected)


@pytest.mark.parametrize(
    ("values", "counts"),
    [([0, 1, 1, 3, 4, None], [1, 2, 0, 2]), ([5, 5], [0, 0, 0, 2])],
)
def test_histogram_includes_max_value_in_last_bin(spark, values, counts):
    histogram_df = distributions.full_histogram(
        create_literal_df(spark, zip(values), "x int"), "x", 4
    )
    assert collect_as_dict(histogram_df, "bin_index", "count") == dict(
        enumerate(counts)
    )


def test_density_curve_matches_gaussian_kde(spark):
    values = np.random.default_rng(2).normal(5, 2, 200)
    df = create_literal_df(
        spark, [("a", value) for value in values], "key string, value double"
    )
    curve_df = distributions.density_curve(df, "value", ["key"], (0, 8), 0.3, points=41)
    in_range_values = values[(values >= 0) & (values <= 8)]
    bandwidth = 0.3 * in_range_values.std(ddof=1) * len(in_range_values) ** -0.2
    kernels = np.exp(
        -0.5 * ((np.linspace(0, 8, 41)[:, None] - in_range_values) / bandwidth) ** 2
    )
    expected = kernels.mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))
    assert_same(curve_df.select("point_index", "density"), list(enumerate(expected)))


@pytest.mark.parametrize("exact", [True, False])
def test_profile_computes_min_and_max_using_native_column_types(spark, exact):
    records = [(9, "b", None, [1]), (10, "", None, None), (10, None, None, [])]
    df = create_literal_df(
        spark, records, "n int, `a.b` string, day date, list array<int>"
    )
    expected = [
        ("n", 3, 0, 2, "9", "10", 29 / 3),
        ("a.b", 3, 1, 2, "", "b", None),
        ("day", 3, 3, 0, None, None, None),
    ]
    assert_same(profile_columns(df, exact=exact), expected)
    assert_same(
        profile_columns(df.limit(0), ["n"], exact), [("n", 0, 0, 0, None, None, None)]
    )
