"""Pattern mining for minimal combinations of traits with a high lift for an outcome."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from covermill.functions.columns import Expression, as_column, complex_literal, quoted
from covermill.functions.conditions import recode
from covermill.functions.numbers import ratio, totals
from covermill.workspace import stage

_COUNT_COLUMNS = ("row_count", "cases")


def mine_high_lift_patterns(
    df: DataFrame,
    traits: Sequence[str],
    outcome: Expression,
    min_lift: float = 2.0,
    min_support: float = 0.01,
    min_cases: int = 5,
    max_traits: int = 3,
) -> DataFrame:
    """Return each qualifying `pattern` of up to `max_traits` traits that has no qualifying subset.

    A trait has the form "column=value"; nulls are ignored. Rows with the `outcome` are cases. A
    pattern qualifies if it covers at least `min_cases` cases and `min_support` of all cases, and
    its `case_share` is at least `min_lift` times the base rate. Comparisons use exact arithmetic.

    As in Apriori, patterns grow one trait at a time, and only from frequent subsets that don't yet
    qualify. Patterns over the same columns are disjoint, so each column combination has at most
    1 / `min_support` such subsets regardless of table size, and they can be broadcast.
    Extensible traits are integer-encoded, and longer patterns are counted as columns of codes.
    """
    if not 0 < min_support <= 1 or max_traits < 1:
        raise ValueError("The share must lie in (0, 1], and a pattern needs a trait")
    count_exprs = [
        F.count("*").alias("row_count"),
        F.count_if(as_column(outcome)).alias("cases"),
    ]
    value_cols = [f"value_{i}" for i in range(len(traits))]
    counts_df = stage(
        df.groupBy(*map(quoted, traits))
        .agg(F.struct(*count_exprs).alias("_tallies"))
        .select(*(F.col(quoted(name)).cast("string") for name in traits), "_tallies.*")
        .toDF(*value_cols, *_COUNT_COLUMNS)
    )
    total_rows, total_cases = counts_df.agg(*totals(_COUNT_COLUMNS)).first()
    case_threshold = max(
        min_cases, math.ceil(Fraction(str(min_support)) * total_cases), 1
    )
    lift_numerator, lift_denominator = Fraction(str(min_lift)).as_integer_ratio()
    has_high_lift = F.expr(
        f"cases * {total_rows * lift_denominator}BD >= row_count * {total_cases * lift_numerator}BD"
    )

    def count_frequent_patterns(
        patterns_df: DataFrame, group_keys: Sequence[str]
    ) -> DataFrame:
        return stage(
            patterns_df.groupBy(*group_keys)
            .agg(*totals(_COUNT_COLUMNS))
            .where(F.col("cases") >= case_threshold)
        )

    candidates_df = counts_df.select(
        *_COUNT_COLUMNS, F.posexplode(F.array(*value_cols)).alias("place", "value")
    )
    trait_label = F.concat(
        F.lit([f"{name}=" for name in traits])[F.col("place")], "value"
    )
    frequent_traits_df = count_frequent_patterns(
        candidates_df.dropna(), ["place", "value"]
    ).withColumn("trait", trait_label)
    result_dfs = [
        frequent_traits_df.where(has_high_lift).select(
            F.array("trait").alias("traits"), *_COUNT_COLUMNS
        )
    ]
    extensible_traits = frequent_traits_df.where(~has_high_lift).collect()
    trait_labels = complex_literal(
        [row.trait for row in extensible_traits], "array<string>"
    )

    code_cols, extensible_df = ["code_1"], None
    candidates_df = (
        _restrict_to_traits(counts_df, value_cols, extensible_traits)
        .withColumn("code_1", F.explode("codes"))
        .where("code_1 > 0")
    )
    for length in range(2, max_traits + 1):
        # Require ascending codes so that each row generates each of its patterns only once.
        code_cols.append(f"code_{length}")
        candidates_df = candidates_df.withColumn(code_cols[-1], F.explode("codes"))
        candidates_df = candidates_df.where(F.col(code_cols[-1]) > F.col(code_cols[-2]))
        if extensible_df is not None:
            for subset in combinations(code_cols, length - 1):
                candidates_df = candidates_df.join(
                    F.broadcast(extensible_df.toDF(*subset)), list(subset), "left_semi"
                )
        frequent_df = count_frequent_patterns(candidates_df, code_cols)
        decoded_traits = F.sort_array(
            F.array(*(F.element_at(trait_labels, F.col(name)) for name in code_cols))
        )
        result_dfs.append(
            frequent_df.where(has_high_lift).select(
                decoded_traits.alias("traits"), *_COUNT_COLUMNS
            )
        )
        extensible_df = frequent_df.where(~has_high_lift).select(*code_cols)

    case_share = ratio("cases", "row_count")
    return reduce(DataFrame.union, result_dfs).select(
        F.array_join("traits", " & ").alias("pattern"),
        F.size("traits").alias("n_traits"),
        "row_count",
        "cases",
        case_share.alias("case_share"),
        ratio(case_share, F.lit(total_cases / max(total_rows, 1))).alias("lift"),
    )


def _restrict_to_traits(
    counts_df: DataFrame, value_cols: Sequence[str], traits: Sequence[Row]
) -> DataFrame:
    """Encode only the given traits, so that infrequent values are never combined into patterns.

    Each row's `codes` array holds the 1-based index of each value in `traits`, or 0 if absent.
    """
    code_maps = [{} for _ in value_cols]
    for code, trait in enumerate(traits, 1):
        code_maps[trait.place][trait.value] = code
    codes = (
        recode(name, code_map, "int")
        for name, code_map in zip(value_cols, code_maps, strict=True)
    )
    return counts_df.select(*_COUNT_COLUMNS, F.array(*codes).alias("codes"))
