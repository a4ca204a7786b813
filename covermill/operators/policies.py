"""Extract policies from bound submissions and audit references to them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covermill.functions.conditions import first_match
from covermill.functions.numbers import total
from covermill.operators.reshape import union_tables

IS_BOUND = "period_status = 'Bound'"
SEGMENT = ("reinsurer_segment",)


def extract_policies(submissions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per `policy_number`, with `columns` from its first bound submission.

    A policy number can appear on several bound submissions. Deduplicating by lowest job number
    prevents join fan-out from multiplying premium, claims or documents.
    """
    bound_df = submissions.where(IS_BOUND).where("policy_number IS NOT NULL")
    first_row = F.min_by(F.struct(*columns), "job_number").alias("first")
    return (
        bound_df.groupBy("policy_number")
        .agg(first_row)
        .select("policy_number", "first.*")
    )


def audit_policy_numbers(
    submissions: DataFrame, tables: Mapping[str, tuple[DataFrame, str, str | None]]
) -> DataFrame:
    """Report policy numbers in `tables` that are null, unknown, or on several bound submissions.

    `tables` maps a table name to its DataFrame, policy number column and optional amount column.
    Each table is pre-aggregated to one row per policy number to avoid skew in the join.
    """
    references = {
        name: df.groupBy(F.col(policy_col).alias("policy_number")).agg(
            F.count("*").alias("row_count"),
            (total(amount_col) if amount_col else F.lit(None))
            .cast("double")
            .alias("amount"),
        )
        for name, (df, policy_col, amount_col) in tables.items()
    }
    bound_df = submissions.where(IS_BOUND)
    bound_counts = bound_df.groupBy("policy_number").agg(F.count("*").alias("bindings"))
    problem = first_match(
        [("policy_number IS NULL", "missing"), ("bindings IS NULL", "unknown")],
        "ambiguous",
    )
    return (
        union_tables(references, "source_table")
        .join(bound_counts, "policy_number", "left")
        .where("bindings IS DISTINCT FROM 1")
        .select(
            "source_table",
            "policy_number",
            problem.alias("problem"),
            "row_count",
            "amount",
        )
    )
