"""Sums, ratios and number parsing that behave the same with ANSI mode on or off."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from covermill.functions.columns import Expression, alias_expressions, as_column, quoted

# An optional minus, digits, and at most one decimal point or comma followed by digits.
_DECIMAL_PATTERN = r"\A-?[0-9]+([.,][0-9]+)?\z"


def total(amount: Expression, where: Expression | None = None) -> Column:
    """Sum `amount` over the rows that match `where`, returning 0 if there are no values.

    Counts stay integers and monetary amounts stay decimals, exact to the cent.
    """
    value = as_column(amount)
    return F.coalesce(
        F.sum(value if where is None else F.when(as_column(where), value)), F.lit(0)
    )


def totals(columns: Iterable[str], where: Expression | None = None) -> list[Column]:
    """Return a `total` aggregate for each column, aliased to the column's name."""
    if where is None:
        return alias_expressions(
            {name: f"coalesce(sum({quoted(name)}), 0)" for name in columns}
        )
    return alias_expressions({name: total(quoted(name), where) for name in columns})


def ratio(numerator: Expression, denominator: Expression) -> Column:
    """Divide as doubles, returning null for a zero denominator."""
    return F.try_divide(as_column(numerator).cast("double"), as_column(denominator))


def share(numerator: Expression, denominator: Expression) -> Column:
    """Divide as doubles, returning 0 if the denominator is zero or either operand is null."""
    return F.coalesce(ratio(numerator, denominator), F.lit(0.0))


def rounded_percent(numerator: Expression, denominator: Expression) -> Column:
    """Return the ratio of two counts as an integer percentage, rounding half to even."""
    return F.rint(ratio(100 * as_column(numerator), denominator)).cast("bigint")


def sum_ignoring_nulls(columns: Iterable[Column | str]) -> Column:
    """Sum the columns row-wise, treating nulls as 0."""
    zero = F.lit(0)
    return reduce(operator.add, (F.coalesce(column, zero) for column in columns), zero)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(number) < math.inf, number)


def parse_decimal(text: Column | str, data_type: str = "double") -> Column:
    """Parse a number with an optional decimal point or comma, returning null for invalid input."""
    trimmed = F.trim(text)
    number = F.replace(trimmed, F.lit(","), F.lit(".")).try_cast(data_type)
    return F.when(trimmed.rlike(_DECIMAL_PATTERN), number)


def strict_double(name: str) -> Column:
    """Cast a string column to double, allowing NaN and infinity. Invalid values raise an error."""
    text = F.col(quoted(name))
    parse_error = F.raise_error(F.concat(F.lit(f"{name} is not a number: "), text))
    return F.when(text.isNotNull(), F.coalesce(text.try_cast("double"), parse_error))


def deterministic_uniform(key: str, seed: int) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on the key and the seed.

    Uses MD5 so that other tools can reproduce the value for a given key.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / 2**32
