"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covermill.errors import SchemaError
from covermill.functions.columns import quoted
from covermill.functions.conditions import holds

JoinKeys = Sequence[str] | Mapping[str, str]


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: JoinKeys,
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join `df` to a lookup table with one row per key, letting Spark split skewed partitions.

    `on` lists the join keys, or maps their names in `df` to their names in `lookup_df`.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
    shuffle and nothing downstream relies on the join's partitioning. A table just grouped by the
    key violates the first condition, and a later step on the same key violates the second, so a
    plain join would leave the hot key in one task. Adding a hash of the key to the join and then
    dropping it satisfies both, and lets the join sort on a number instead of a long string.
    No broadcast hint is set: Spark broadcasts the table only if it is estimated to be small enough.
    """
    key_map = dict(on) if isinstance(on, Mapping) else {name: name for name in on}
    _validate_join_key_types(df, lookup_df, key_map)
    key_aliases = {
        right_key: f"_table_key_{i}" for i, right_key in enumerate(key_map.values())
    }
    left = df.withColumn("_row_hash", F.xxhash64(*key_map))
    right = lookup_df.withColumn(
        "_table_hash", F.xxhash64(*key_aliases)
    ).withColumnsRenamed(key_aliases)
    equality_op = "<=>" if match_nulls else "="
    conditions = [
        f"{quoted(left_key)} {equality_op} {key_aliases[right_key]}"
        for left_key, right_key in key_map.items()
    ]
    joined_df = left.join(
        right, F.expr(" AND ".join(["_row_hash = _table_hash", *conditions])), how
    )
    return joined_df.drop("_row_hash", "_table_hash", *key_aliases.values())


def sort_merge_lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: JoinKeys, how: str = "left"
) -> DataFrame:
    """Run `lookup_join` as a sort-merge join to avoid broadcasting an underestimated input.

    Spark estimates input size from the source files, ignoring compression and rows generated by
    an explode or a Python function. It also builds every broadcast table in a single process.
    """
    return lookup_join(df, lookup_df.hint("merge"), on, how)


def add_group_aggregates(
    df: DataFrame, group_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Rows with a null key get nulls.

    A window would send a whole group through one task. Instead, this partially aggregates before
    the shuffle and joins the result back. `df` is evaluated twice, so materialize it first if it
    is expensive to compute.
    """
    return lookup_join(df, df.groupBy(*group_cols).agg(*aggregates), group_cols)


def add_exists_flag(
    df: DataFrame, other_df: DataFrame, on: JoinKeys, flag_col: str
) -> DataFrame:
    """Add a flag for whether the row's join key exists in `other_df`. Null keys never match."""
    keys_df = other_df.select(
        *(on.values() if isinstance(on, Mapping) else on)
    ).distinct()
    return lookup_join(df, keys_df.withColumn(flag_col, F.lit(True)), on).withColumn(
        flag_col, holds(flag_col)
    )


def _validate_join_key_types(
    df: DataFrame, lookup_df: DataFrame, key_map: Mapping[str, str]
) -> None:
    """Raise `SchemaError` if a join key is missing or its types differ between the two sides.

    Equal values of different types hash differently and would silently fail to match.
    """
    left_types = dict(df.dtypes)
    right_types = dict(lookup_df.dtypes)
    for left_key, right_key in key_map.items():
        if left_key not in left_types or left_types[left_key] != right_types.get(
            right_key
        ):
            raise SchemaError(
                f"Cannot join {left_key} ({left_types.get(left_key, 'missing')}) "
                f"to {right_key} ({right_types.get(right_key, 'missing')})"
            )
