"""File stream sources and micro-batch processing into stored tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.errors import CovermillError
from covermill.functions.conditions import any_of
from covermill.operators.reshape import union_tables
from covermill.schemas import TABLES, to_ddl, require_columns
from covermill.sources.files import escape_glob, build_stream_glob


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming query.

    Without an `interval`, such as "5 minutes", the query processes all available data and stops,
    which suits scheduled jobs. `files_per_batch` limits the work between checkpoints.
    """

    interval: str | None = None
    files_per_batch: int = 10_000


def run_micro_batches(
    spark: SparkSession,
    data_dir: str,
    feeds: Mapping[str, Sequence[str]],
    batch_fn: Callable[..., object],
    checkpoint_root: str,
    trigger_config: TriggerConfig,
) -> None:
    """Stream the Parquet files of the input tables, blocking until the query terminates.

    `feeds` maps table names to their required columns. For each micro-batch, `batch_fn` receives
    the new rows of each table, in the order of `feeds`, followed by the batch name.

    A file missing a required column raises `SchemaError` before its batch is applied; replace the
    file and restart. On restart, Spark replays the last micro-batch under the same name, and stored
    tables skip batches they have already applied. This gives exactly-once processing, provided that
    any tables `batch_fn` both reads and writes are written last.
    """
    errors: list[CovermillError] = []

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        tables = [
            rows.where(F.col("feed") == feed).select("file", f"{feed}.*")
            for feed in feeds
        ]
        try:
            batch_fn(*map(_validate_file_columns, tables), f"micro-batch {batch_id}")
        except CovermillError as error:
            errors.append(error)
            raise

    streams = {
        feed: _read_table_stream(spark, data_dir, feed, feeds[feed], trigger_config)
        for feed in feeds
    }
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        union_tables(streams, "feed")
        .writeStream.foreachBatch(process_batch)
        .trigger(**trigger)
    )
    try:
        writer.option(
            "checkpointLocation", f"{checkpoint_root}/progress"
        ).start().awaitTermination()
    except StreamingQueryException as query_error:
        if errors:
            raise errors[0] from query_error
        raise


def _read_table_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    columns: Sequence[str],
    trigger_config: TriggerConfig,
) -> DataFrame:
    """Stream each new row as a struct named after its table, along with its source `file`."""
    reader = spark.readStream.schema(
        to_ddl({name: TABLES[table][name] for name in columns})
    )
    # By default Spark ignores files over a week older than the newest, which can skip restored files.
    reader = reader.options(
        maxFilesPerTrigger=trigger_config.files_per_batch, maxFileAge="36500d"
    )
    df = reader.parquet(build_stream_glob(data_dir, f"{table}.parquet"))
    return df.select(
        F.col("_metadata.file_path").alias("file"), F.struct(*columns).alias(table)
    )


def _validate_file_columns(rows: DataFrame) -> DataFrame:
    """Validate that every source file has the required columns, then drop the `file` column.

    Spark reads a missing column as nulls, so only files with an all-null column are reopened.
    """
    columns = rows.drop("file").columns
    has_all_null_column = any_of(F.count(name) == 0 for name in columns)
    for file, _ in (
        rows.groupBy("file")
        .agg(has_all_null_column.alias("suspect"))
        .where("suspect")
        .collect()
    ):
        actual_columns = rows.sparkSession.read.parquet(
            escape_glob(unquote(file))
        ).columns
        require_columns(actual_columns, columns, unquote(file))
    return rows.drop("file")
