"""Reconcile saved pricing responses with their requests and convert them to priced quotes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covermill.functions.conditions import first_match, holds
from covermill.functions.dates import month_label
from covermill.functions.numbers import sum_ignoring_nulls
from covermill.operators.market import COVERS

# Internal package names for the covers, ordered narrowest first to match `COVERS`.
PACKAGES = ("RC", "RC+", "TR")

# Requests and prices are stored in one file per combination of these columns.
BATCH_KEY_COLUMNS = ("file_month", "cover")


def with_cover(requests: DataFrame) -> DataFrame:
    """Add `cover`, the comparison site's name for `package_name`; null for unknown packages."""
    conditions = (F.col("package_name") == package for package in PACKAGES)
    return requests.withColumn(
        "cover", first_match(zip(conditions, COVERS, strict=True))
    )


def with_batch(requests: DataFrame) -> DataFrame:
    """Derive `BATCH_KEY_COLUMNS` from start date and package, unless already set on load."""
    if set(BATCH_KEY_COLUMNS) <= set(requests.columns):
        return requests
    return with_cover(requests.withColumn("file_month", month_label("date_start")))


def in_batch(month: str | None, cover: str | None) -> Column:
    """Return a null-safe predicate matching the given file_month and cover."""
    return F.col("file_month").eqNullSafe(month) & F.col("cover").eqNullSafe(cover)


def is_auditable() -> Column:
    """Return a predicate matching requests or responses with a client id and a known cover."""
    return holds(F.isnotnull("id_client") & F.col("cover").isin(*COVERS))


def to_priced_quotes(results: DataFrame) -> DataFrame:
    """Convert successful `batch_price` results to the input schema for market positioning.

    The pure premium is the sum of the columns prefixed with `pp_`.
    """
    pure_premium_columns = [name for name in results.columns if name.startswith("pp_")]
    return with_cover(results.where("ok")).withColumns(
        {
            "line_id": F.col("request_id"),
            "pure_premium": sum_ignoring_nulls(pure_premium_columns).cast("double"),
        }
    )


def audit_pricing_responses(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Count and reconcile requests and responses per client and cover, and flag price anomalies.

    `requests` come from `with_cover` and `responses` from `parse_pure_premiums`. The latest saved
    price is used, and is flagged if it is below the pure premium or the price of a narrower cover.
    """
    combined = requests.select("id_client", "cover", "request_id").unionByName(
        responses.select("id_client", "cover", "line_id", "premium_ht", "pure_premium"),
        allowMissingColumns=True,
    )
    outcome_rules = [
        ("count(request_id) = 0", "unrequested"),
        ("count(line_id) = 0", "unanswered"),
        ("count(premium_ht) = 0", "unpriced"),
        ("min(premium_ht) < max(premium_ht)", "conflicting"),
    ]
    priced_line_id = F.expr("nvl2(premium_ht, line_id, NULL)")
    audited = (
        combined.where(is_auditable())
        .groupBy("id_client", "cover")
        .agg(
            F.count("request_id").alias("requests"),
            F.count("line_id").alias("answers"),
            first_match(outcome_rules, "priced").alias("outcome"),
            *(
                F.max_by(name, priced_line_id).alias(name)
                for name in ("premium_ht", "pure_premium")
            ),
        )
    )
    # After aggregation, each client has at most one row per cover.
    cover_rank = F.array_position(F.lit(list(COVERS)), F.col("cover"))
    narrower_covers_window = (
        Window.partitionBy("id_client")
        .orderBy(cover_rank)
        .rowsBetween(-len(COVERS), -1)
    )
    return audited.withColumns(
        {
            "below_cost": holds("premium_ht < round(pure_premium, 6)"),
            "below_narrower": holds(
                F.col("premium_ht") < F.max("premium_ht").over(narrower_covers_window)
            ),
        }
    )
