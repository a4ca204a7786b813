"""Queries that run each streaming job over all input files and return its final result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from covermill.operators.reshape import cast_decimals_to_double
from covermill.streaming import jobs
from covermill.workspace import new_scratch_folder


def stream_daily_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily quote volume, footprint and conversion per channel."""
    return jobs.track_footprint(spark, data_dir, new_scratch_folder(spark, "stream"))


def stream_requote_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prospects with more than ten quotes and when they exceeded that threshold."""
    return jobs.alert_on_requotes(spark, data_dir, new_scratch_folder(spark, "stream"))


def stream_claim_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open claims that had a fraud indicator at ingestion."""
    return jobs.screen_claims(spark, data_dir, new_scratch_folder(spark, "stream"))


def stream_written_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return written premium per binding month, using the latest version of each invoice."""
    output = new_scratch_folder(spark, "stream")
    return cast_decimals_to_double(jobs.track_written_premium(spark, data_dir, output))


def stream_signed_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bound submissions whose policyholder has completed an electronic signature."""
    return jobs.match_signatures(spark, data_dir, new_scratch_folder(spark, "stream"))
