"""Named queries for the statistical models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.conditions import all_matches
from covermill.operators import lag
from covermill.operators.distributions import full_histogram
from covermill.operators.prospects import link_prospects, estimate_time_to_bind
from covermill.operators.quotes import filter_as_of
from covermill.plans.defaults import CLOSING_MONTH, REPORT_DATE
from covermill.plans.models import jobs
from covermill.sources.tables import read_table
from covermill.workspace import new_scratch_folder


def conversion_lag_model(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return Poisson coefficients for the number of days prospects take to bind or become leads."""
    return jobs.fit_lag_model(
        spark, data_dir, new_scratch_folder(spark, "lag"), report_date
    )


def pending_conversion(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the probability that each quote is still too recent to have been bound."""
    quotes = _read_quotes_as_of(spark, data_dir, report_date)
    scored = lag.pending_conversion(
        quotes, lag.fit_conversion_lag(quotes)["bound"], report_date
    )
    return scored.select("job_number", "age_days", "expected_days", "probability")


def conversion_lag_histogram(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE, bins: int = 30
) -> DataFrame:
    """Bin the days from first to last quote for bound prospects, overall and per model feature."""
    bound_prospects = lag.compute_conversion_lags(
        _read_quotes_as_of(spark, data_dir, report_date)
    ).where("bound")
    populations = all_matches({"all": "true", **{flag: flag for flag in lag.FEATURES}})
    exploded = bound_prospects.withColumn("population", F.explode(populations))
    return full_histogram(exploded, "lag", bins, ["population"], "prospects")


def time_to_bind_curve(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the share of prospects still unbound by days since their first quote, per channel."""
    return estimate_time_to_bind(
        _read_quotes_as_of(spark, data_dir, report_date), report_date
    )


def footprint_model_table(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return each quote's label, prospect weight, week and split, to model who is shown a price."""
    output = new_scratch_folder(spark, "footprint-table")
    table = jobs.export_footprint_table(spark, data_dir, output, report_date)
    return table.drop(*jobs.RISK_COLUMNS)


def footprint_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote's predicted probability of being shown a price."""
    return jobs.train_footprint_model(
        spark, data_dir, new_scratch_folder(spark, "footprint-model")
    )


def top5_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted probability that our price ranks in the top five for each request."""
    return jobs.train_top5_model(
        spark, data_dir, new_scratch_folder(spark, "top5-model")
    )


def market_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted price needed to rank in the top five, for every request and quote."""
    return jobs.train_price_model(
        spark, data_dir, new_scratch_folder(spark, "price-model")
    )


def conversion_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each priced quote's bind probability at its premium and at 10% below and above it."""
    return jobs.train_conversion_model(
        spark, data_dir, new_scratch_folder(spark, "conversion-model")
    )


def claim_frequency_model(
    spark: SparkSession, data_dir: str, closing_month: str = CLOSING_MONTH
) -> DataFrame:
    """Return the base claim frequency and the relativity of each level of five risk factors."""
    output = new_scratch_folder(spark, "frequency-model")
    return jobs.fit_frequency_model(spark, data_dir, output, closing_month)


def _read_quotes_as_of(
    spark: SparkSession, data_dir: str, report_date: date
) -> DataFrame:
    return link_prospects(
        filter_as_of(read_table(spark, data_dir, "submissions"), report_date)
    )
