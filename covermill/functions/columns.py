"""Column helpers. Any rule or measure in the library can be a `Column` or a SQL string."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

Expression = Column | str


def as_column(expression: Expression) -> Column:
    """Convert an expression to a `Column`. Strings, including column names, are parsed as SQL."""
    return F.expr(expression) if isinstance(expression, str) else expression


def alias_expressions(expressions: Mapping[str, Expression]) -> list[Column]:
    """Alias each expression with its key, for use in `select` and `agg`."""
    return [
        (
            F.expr(f"{value} AS {quoted(name)}")
            if isinstance(value, str)
            else value.alias(name)
        )
        for name, value in expressions.items()
    ]


def complex_literal(value: list | dict, data_type: str) -> Column:
    """Build an array or map as one literal. `F.lit` would make several JVM calls per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark doesn't split it at dots or spaces."""
    return "`" + name.replace("`", "``") + "`"
