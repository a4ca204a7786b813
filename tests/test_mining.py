"""Tests comparing frequent-value and high-lift pattern mining with exact counts."""

from __future__ import annotations

import random
import re
from collections import Counter
from datetime import datetime
from functools import reduce
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from covermill.operators import frequent
from covermill.operators.frequent import find_frequent_values, merge_summaries
from covermill.operators.patterns import mine_high_lift_patterns
from covermill.operators.reshape import create_literal_df
from covermill.operators.rules import Rulebook
from covermill.plans.quotes.jobs import find_missing_rules
from tests.support import (
    assert_same,
    read_published_csv,
    collect_sorted_rows,
    capture_shuffles,
    write_tables,
)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 12), min_size=1), min_size=2), st.integers(1, 6)
)
def test_merged_summaries_undercount_within_error_bound(batches, max_counters):
    summaries = (np.unique(batch, return_counts=True) for batch in batches)
    values, counts = reduce(lambda a, b: merge_summaries(a, b, max_counters), summaries)
    true_counts = Counter(sum(batches, []))
    estimates = dict(zip(values, counts, strict=True))
    assert len(estimates) <= max_counters
    for value, count in true_counts.items():
        assert (
            0
            <= count - estimates.get(value, 0)
            <= true_counts.total() // (max_counters + 1)
        )


def test_finds_values_at_frequency_threshold_in_high_cardinality_columns(spark):
    value_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 100 = 1 AND id > 1 THEN -2 ELSE id END AS v"
    df = spark.range(300_000, numPartitions=7).selectExpr(
        "id", value_expr, "if(id < 3000, 0, id) w"
    )
    expected = [("v", "-1", 3000, 0.01, 1), ("w", "0", 3000, 0.01, 1)]
    assert_same(find_frequent_values(df, 0.01), expected)
    assert (
        sum(map(len, frequent._find_candidate_hashes(df, 3000, 300_000, 200).values()))
        == 3
    )


def test_frequent_values_handle_nulls_ties_timestamps_and_special_column_names(spark):
    march_ts = datetime(2023, 3, 26, 2, 30)
    january_ts = datetime(2023, 1, 1, 0, 0, 0, 120)
    rows = [
        ("", march_ts, [1]),
        (None, march_ts, [1]),
        ("", january_ts, []),
        (None, january_ts, []),
        ("a", march_ts, []),
    ]
    df = create_literal_df(
        spark, rows, "`a.b` string, count timestamp_ntz, nested array<int>"
    )
    assert_same(
        find_frequent_values(df, 0.4),
        [
            ("a.b", "", 2, 0.4, 1),
            ("a.b", None, 2, 0.4, 1),
            ("count", "2023-03-26 02:30:00.000000", 3, 0.6, 1),
            ("count", "2023-01-01 00:00:00.000120", 2, 0.4, 2),
        ],
    )
    assert (
        find_frequent_values(df, 1).isEmpty()
        and find_frequent_values(df.limit(0)).isEmpty()
    )


@pytest.mark.parametrize(("max_traits", "min_lift"), [(3, 2.75), (4, 3.5)])
def test_patterns_match_brute_force_search(spark, max_traits, min_lift):
    rng = random.Random(4)
    columns = ["a", "b", "c.d", "rest", "traits"]
    rows = [rng.choices([0, 0, 1, 1, 2, None], k=5) for _ in range(1500)]
    rows = [
        (*row, rng.random() < (0.7 if set(row[:max_traits]) == {0} else 0.1))
        for row in rows
    ]
    row_counts, positive_counts = Counter(), Counter()
    for *values, is_positive in rows:
        items = [
            f"{name}={value}"
            for name, value in zip(columns, values, strict=True)
            if value is not None
        ]
        for pattern in (
            itemset for n in range(max_traits + 1) for itemset in combinations(items, n)
        ):
            row_counts[pattern] += 1
            positive_counts[pattern] += is_positive
    qualifying = [
        itemset
        for itemset in row_counts
        if positive_counts[itemset] >= max(5, positive_counts[()] / 100)
        and positive_counts[itemset] * row_counts[()]
        >= min_lift * positive_counts[()] * row_counts[itemset]
    ]
    minimal = [
        itemset
        for itemset in qualifying
        if not any(set(other) < set(itemset) for other in qualifying)
    ]
    df = create_literal_df(
        spark, rows, ", ".join(f"`{name}` int" for name in columns) + ", hit boolean"
    )
    patterns_df = mine_high_lift_patterns(
        df, columns, "hit", min_lift, max_traits=max_traits
    )
    expected = [
        (
            " & ".join(itemset),
            len(itemset),
            row_counts[itemset],
            positive_counts[itemset],
        )
        for itemset in minimal
    ]
    assert max(map(len, minimal)) == max_traits
    assert_same(patterns_df.drop("case_share", "lift"), expected)
    assert mine_high_lift_patterns(df.limit(0), columns, "hit").isEmpty()


def test_multi_item_patterns_use_numeric_shuffle_keys(spark):
    df = spark.range(64).selectExpr(
        "id % 2 AS a", "id % 4 < 2 AS b", "id % 8 < 4 AS c", "id"
    )
    with capture_shuffles(spark) as shuffles:
        assert (
            mine_high_lift_patterns(df, ["a", "b", "c"], "id % 8 = 0", 8).count() == 1
        )
    exchanges = [re.sub(r"#\d+", "", description) for description, _ in shuffles]
    assert any(
        "hashpartitioning(code_1, code_2, code_3," in exchange for exchange in exchanges
    )
    assert not any("hashpartitioning(traits" in exchange for exchange in exchanges)


def test_patterns_handle_empty_strings_special_characters_and_nulls(spark):
    special_chars = 'é "\\ & ='
    rows = [
        ("", special_chars, True),
        ("", "x", False),
        ("x", special_chars, False),
        (None, None, True),
    ] * 5
    rows += [("x", "x", None)] * 5
    df = create_literal_df(spark, rows, "z string, a string, hit boolean")
    patterns_df = mine_high_lift_patterns(df, ["z", "a"], "hit")
    assert_same(patterns_df, [(f"a={special_chars} & z=", 2, 5, 5, 1.0, 2.5)])
    assert mine_high_lift_patterns(df, ["z", "a"], "hit", max_traits=1).isEmpty()
    assert mine_high_lift_patterns(df, ["z", "a"], "false").isEmpty()
    single_item_df = mine_high_lift_patterns(df, ["z", "a"], "hit", min_lift=1.25)
    assert collect_sorted_rows(single_item_df, "pattern") == [
        (f"a={special_chars}",),
        ("z=",),
    ]


def test_missing_rule_is_reported_until_added_to_rulebook(spark, tmp_path):
    carrier_quote = {"carrier_quote_id": "c", "has_formulas": True}
    quotes = [{**carrier_quote, "vh_parking": "Garage"}] * 20 + [
        {"vh_parking": "Field"}
    ] * 9
    quotes += [{**carrier_quote, "vh_parking": "Street", "has_formulas": None}] * 5
    job_args = spark, write_tables(tmp_path / "in", submissions=quotes), str(tmp_path)
    patterns_df = find_missing_rules(*job_args, traits=["vh_parking"])
    assert collect_sorted_rows(patterns_df) == [("vh_parking=Street", 1, 5, 5, 1, 5)]
    rulebook = Rulebook(area={"street": "vh_parking = 'Street'"})
    find_missing_rules(*job_args, rulebook, ["vh_parking"])
    assert read_published_csv(spark, tmp_path / "unexplained_refusals") == []
