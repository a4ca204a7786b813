"""Maintenance jobs for incrementally updated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from covermill.sources.stored import StoredTable


def compact_table(spark: SparkSession, output: str) -> DataFrame:
    """Compact a stored table by rewriting its current rows to replace the per-batch directories.

    Updates never trigger compaction, so schedule it when reads become slow and there are no
    concurrent writers. The record of applied batches is preserved.
    """
    return StoredTable(spark, output).compact().read()
