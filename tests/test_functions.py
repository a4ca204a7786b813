"""Edge-case tests for column expressions."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from covermill.functions import conditions, dates, numbers
from covermill.functions.bands import band
from covermill.operators.reshape import create_literal_df
from tests.support import settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(spark, request):
    """Yield a helper that evaluates an expression over the given values of column `x`."""

    def evaluate_expression(expression, data_type, values):
        df = create_literal_df(spark, zip(values), f"x {data_type}")
        return [value for (value,) in df.select(expression).collect()]

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield evaluate_expression


def test_band_lower_bound_is_inclusive(evaluate):
    band_expr = band("x", {10: "high", 0: "low"})
    actual = evaluate(band_expr, "double", [-0.1, 0.0, 9.99, 10.0, 1e9, None])
    assert actual == [None, "low", "low", "high", "high", None]


def test_percentages_round_half_to_even(evaluate):
    assert evaluate(numbers.rounded_percent("x", "8"), "bigint", [1, 3, 0, 9]) == [
        12,
        38,
        0,
        112,
    ]


def test_division_by_zero(evaluate):
    assert evaluate(numbers.ratio("1", "x"), "int", [4, 0, None]) == [0.25, None, None]
    assert evaluate(numbers.share("1", "x"), "int", [4, 0, None]) == [0.25, 0.0, 0.0]


def test_parse_decimal_accepts_point_or_comma_separator(evaluate):
    assert evaluate(
        numbers.parse_decimal("x"), "string", ["12.50", " 12,50 ", "-3"]
    ) == [
        12.5,
        12.5,
        -3,
    ]
    malformed = ["", "nan", "1e3", ".5", "5.", "+5", "1,234.5", "1 2", "7\n", "٣", None]
    assert set(evaluate(numbers.parse_decimal("x"), "string", malformed)) == {None}


def test_non_finite_values_become_null(evaluate):
    actual = evaluate(
        numbers.finite_or_null(F.col("x")),
        "double",
        [-1.5, math.nan, math.inf, -math.inf],
    )
    assert actual == [-1.5, None, None, None]


def test_sums_skip_nulls(evaluate):
    assert evaluate(numbers.sum_ignoring_nulls(["x", F.lit(2)]), "int", [1, None]) == [
        3,
        2,
    ]
    assert evaluate(numbers.total("x", "x > 1"), "int", [1, 2, None, 3]) == [5]
    assert evaluate(numbers.total("x"), "int", []) == [0]


def test_week_number_is_negative_before_launch(evaluate):
    days = [date(2022, 12, day) for day in (11, 12, 18, 19)]
    assert evaluate(dates.week_number("x"), "date", [*days, None]) == [
        -1,
        0,
        0,
        1,
        None,
    ]


def test_whole_years_round_down(evaluate):
    age = dates.whole_years_between("x", F.lit(date(2023, 7, 1)))
    assert evaluate(
        age, "date", [date(2005, 6, 30), date(2005, 7, 2), date(2023, 7, 2)]
    ) == [
        18,
        17,
        -1,
    ]


def test_null_conditions_evaluate_to_false(evaluate):
    values = [1, 5, None]
    assert evaluate(~conditions.holds("x > 2"), "int", values) == [True, False, True]
    assert evaluate(conditions.any_of(["x = 1", "x = 2"]), "int", values) == [
        True,
        False,
        False,
    ]
    matches = conditions.all_matches({"positive": "x > 0", "large": "x > 2"})
    assert evaluate(matches, "int", values) == [["positive"], ["positive", "large"], []]


def test_recode_defaults_unmapped_values_to_zero(evaluate):
    values = ["it's", "other", None]
    assert evaluate(conditions.recode("x", {"it's": 1}, "int"), "string", values) == [
        1,
        0,
        0,
    ]
    assert evaluate(conditions.recode("x", {}, "int"), "string", values) == [0, 0, 0]
