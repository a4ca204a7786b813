"""Resumable pricing runs, checkpointed with Structured Streaming.

Requests are written to a file-based queue and streamed through the tariff into Spark's file sink.
Each micro-batch is one commit, in which every task processes one file with no shuffle.
The checkpoint tracks processed files and the sink's metadata log exposes only complete
micro-batches, so responses are committed exactly once and never rewritten, however a run stops.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covermill.errors import TariffOutageError
from covermill.operators.pacing import Pacing, Tariff
from covermill.operators.pricing import (
    CHUNK_SIZE,
    PAYLOAD_COLUMNS,
    batch_price,
    build_json_payloads,
)
from covermill.schemas import Schema
from covermill.sources.files import Folder, build_stream_glob

_ID_COLUMNS = ("request_id", "id_client", "package_name")
_ATTEMPT_KEY = ["request_id", "attempt"]
# Internal name for the attempt number, so it can't collide with a request column a tariff needs.
_DUE_ATTEMPT_COLUMN = "_due_attempt"

# Default number of requests that each task prices between commits. This takes a few minutes
# with a remote tariff.
_REQUESTS_PER_CALLER = 100 * CHUNK_SIZE


@dataclass(frozen=True)
class PricingRun:
    """A resumable run for one request table, with its queue, checkpoint and responses in `folder`.

    `callers` tasks (one per core by default) call the tariff concurrently, rate-limited by `pacing`.
    Responses are committed after at most `save_every` requests, then tasks sleep `pause` seconds.
    """

    folder: str
    callers: int | None = None
    save_every: int | None = None
    pause: float = 0.0
    pacing: Pacing = Pacing()
    chunk_size: int = CHUNK_SIZE

    def price(
        self,
        requests: DataFrame,
        tariff: Tariff,
        columns: Sequence[str] = PAYLOAD_COLUMNS,
        fields: Schema | None = None,
        retry_failed: bool = False,
    ) -> DataFrame:
        """Price requests with no saved response and return the latest response for each request.

        Failures are saved as responses and retried only with `retry_failed`. A persistent outage
        raises `TariffOutageError`, and the next run resumes from the last checkpoint.
        """
        spark = requests.sparkSession
        concurrency = self.callers or spark.sparkContext.defaultParallelism
        attempts = requests.withColumn(_DUE_ATTEMPT_COLUMN, F.lit(1))
        queue_schema = _build_queue_entries(attempts, columns).schema

        reader = spark.readStream.schema(queue_schema).option("maxFileAge", "36500d")
        queue_glob = build_stream_glob(self.folder, "queue")
        request_stream = reader.option("maxFilesPerTrigger", concurrency).parquet(
            queue_glob
        )
        priced_stream = batch_price(
            request_stream,
            tariff,
            self.chunk_size,
            fields,
            self.pacing,
            concurrency,
            self.pause,
        )
        if retry_failed and Folder(spark, f"{self.folder}/answers").exists():
            failed = self._answers(priced_stream).where("NOT ok")
            retries = failed.selectExpr(
                "request_id", f"attempt + 1 AS {_DUE_ATTEMPT_COLUMN}"
            )
            attempts = attempts.unionByName(requests.join(retries, "request_id"))
        self._enqueue(attempts, columns, concurrency)
        self._drain(priced_stream)
        return self._answers(priced_stream).drop("attempt")

    def _enqueue(
        self, attempts: DataFrame, columns: Sequence[str], concurrency: int
    ) -> None:
        """Enqueue new attempts, partitioned evenly into one file per task and micro-batch.

        Payloads are built last, so a restart doesn't rebuild them for requests already queued.
        """
        spark = attempts.sparkSession
        queue_path = f"{self.folder}/queue"
        if Folder(spark, queue_path).has_data():
            queued = spark.read.parquet(queue_path).selectExpr(
                "request_id", f"attempt AS {_DUE_ATTEMPT_COLUMN}"
            )
            attempts = attempts.join(queued, queued.columns, "left_anti")
        records_per_file = (
            math.ceil(self.save_every / concurrency)
            if self.save_every
            else _REQUESTS_PER_CALLER
        )
        entries = _build_queue_entries(attempts.repartition(concurrency), columns)
        entries.write.option("maxRecordsPerFile", records_per_file).parquet(
            queue_path, "append"
        )

    def _drain(self, priced_stream: DataFrame) -> None:
        writer = priced_stream.writeStream.option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        query = writer.trigger(availableNow=True).start(
            f"{self.folder}/answers", "parquet"
        )
        try:
            query.awaitTermination()
        except StreamingQueryException as exc:
            if TariffOutageError.__name__ in str(exc):
                raise TariffOutageError(
                    "The tariff stayed down; run again to go on"
                ) from exc
            raise
        finally:
            query.stop()

    def _answers(self, priced_stream: DataFrame) -> DataFrame:
        """Read the committed output of `priced_stream`, keeping each request's latest attempt."""
        responses = priced_stream.sparkSession.read.schema(
            priced_stream.schema
        ).parquet(f"{self.folder}/answers")
        superseded = responses.where("attempt > 1").selectExpr(
            "request_id", "attempt - 1 AS attempt"
        )
        if superseded.isEmpty():
            return responses
        return responses.join(superseded, _ATTEMPT_KEY, "left_anti").select(
            responses.columns
        )


def _build_queue_entries(attempts: DataFrame, columns: Sequence[str]) -> DataFrame:
    payloads = build_json_payloads(
        attempts, [*_ID_COLUMNS, _DUE_ATTEMPT_COLUMN], columns
    )
    return payloads.selectExpr(
        *_ID_COLUMNS, "payload", f"{_DUE_ATTEMPT_COLUMN} AS attempt"
    )
