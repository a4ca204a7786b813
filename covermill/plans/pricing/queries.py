"""Named queries for bulk pricing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from covermill.operators.market import REQUEST_KEY
from covermill.operators.pacing import Tariff
from covermill.operators.pricing import (
    MOCK_TARIFF_FIELDS,
    build_json_payloads,
    rehearsal_tariff,
    revised_rehearsal_tariff,
)
from covermill.operators.reshape import cast_decimals_to_double
from covermill.plans.pricing import jobs
from covermill.schemas import Schema
from covermill.sources.tables import read_table
from covermill.workspace import new_scratch_folder


def pricing_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON payload sent to the tariff for each request."""
    return build_json_payloads(read_table(spark, data_dir, "pricing_requests"))


def bulk_pricing(
    spark: SparkSession, data_dir: str, tariff: Tariff = rehearsal_tariff
) -> DataFrame:
    """Return the tariff response for each request, using the offline mock tariff by default."""
    results = jobs.price_table(
        spark, data_dir, new_scratch_folder(spark, "pricing"), tariff
    )
    return results.drop("package_name", "answer")


def month_cover_repricing(
    spark: SparkSession,
    data_dir: str,
    month: str = "2023-03",
    cover: str = "tous_risques",
    tariff: Tariff = rehearsal_tariff,
    revised_tariff: Tariff = revised_rehearsal_tariff,
) -> DataFrame:
    """Return all current prices after repricing one month and cover with a revised tariff."""
    output = new_scratch_folder(spark, "price-files")
    jobs.price_batches(spark, data_dir, output, tariff, version=1)
    prices = jobs.reprice_batch(
        spark, data_dir, output, month, cover, revised_tariff, version=2
    )
    return prices.drop("answer", "message")


def market_repricing(
    spark: SparkSession,
    data_dir: str,
    tariff: Tariff = rehearsal_tariff,
    fields: Schema = MOCK_TARIFF_FIELDS,
) -> DataFrame:
    """Return each market request's price, expected loss ratio and position under a new tariff."""
    output = new_scratch_folder(spark, "repricing")
    return jobs.reprice_market(spark, data_dir, output, tariff, fields).selectExpr(
        REQUEST_KEY,
        "cover",
        "old_top5",
        "request_id",
        "price_ht AS premium_ht",
        *fields,
        "pure_premium",
        "own_price AS new_price",
        "try_divide(pure_premium, price_ht) AS new_elr",
        "own_top5 AS new_top5",
    )


def pricing_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag missing tariff responses and conflicting or suspiciously low prices per client and cover."""
    output = new_scratch_folder(spark, "pricing-audit")
    return cast_decimals_to_double(jobs.audit_pricing_run(spark, data_dir, output))
