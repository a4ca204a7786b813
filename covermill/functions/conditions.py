"""Null-safe boolean flags and rule tables."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covermill.functions.columns import Expression, as_column, complex_literal, quoted


def holds(condition: Expression) -> Column:
    """Evaluate the condition with null as false, so that it can be negated and counted safely."""
    return F.equal_null(as_column(condition), F.lit(True))


def add_flags(df: DataFrame, conditions: Mapping[str, Expression]) -> DataFrame:
    """Add a non-null boolean column for each named condition."""
    return df.withColumns(
        {name: holds(condition) for name, condition in conditions.items()}
    )


def any_of(conditions: Iterable[Expression]) -> Column:
    """Return true if at least one condition is true. The result is never null."""
    return holds(reduce(operator.or_, map(as_column, conditions), F.lit(False)))


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true if none of the named columns is null."""
    return reduce(operator.and_, map(F.isnotnull, columns), F.lit(True))


def first_match(cases: Iterable[tuple[Expression, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN that returns the value of the first matching case, else `default`."""
    case_expr = None
    for condition, value in cases:
        predicate = as_column(condition)
        case_expr = (
            F.when(predicate, value)
            if case_expr is None
            else case_expr.when(predicate, value)
        )
    return F.lit(default) if case_expr is None else case_expr.otherwise(default)


def all_matches(conditions: Mapping[str, Expression]) -> Column:
    """Return an array with the names of the conditions that are true."""
    names = [
        F.when(as_column(condition), name) for name, condition in conditions.items()
    ]
    return F.array_compact(F.array(*names))


def pack_flags(flags: Sequence[str]) -> Column:
    """Pack up to 63 flags into a bigint bitmask, which is cheap to group by and shuffle."""
    if len(flags) > 63:
        raise ValueError(
            f"At most 63 different flags can be used together, not {len(flags)}"
        )
    bits = (
        f"shiftleft(bigint({quoted(flag)} IS TRUE), {bit})"
        for bit, flag in enumerate(flags)
    )
    return F.expr(" | ".join(bits) or "0L")


def recode(
    column: Column | str, mapping: Mapping[str, float], data_type: str
) -> Column:
    """Map strings to numbers using a small lookup. Unmapped values and nulls become 0."""
    lookup = complex_literal(dict(mapping), f"map<string, {data_type}>")
    return F.coalesce(F.try_element_at(lookup, column), F.lit(0))
