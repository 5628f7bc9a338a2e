"""Start streaming queries and await their termination."""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidegate.files import FileSystemClient
from tidegate.functions.durations import Duration, format_interval
from tidegate.plans.scratch import short_lived_storage
from tidegate.sinks.tables import UpsertTable, create_empty_df
from tidegate.streaming.settings import pin_checkpoint

TERMINATION_MODES = ("end", "idle", "stopped")

_STOP_TIMEOUT_SECONDS = 5
_POLL_SECONDS = 0.02

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Run:
    """Termination, batching and retention settings for a streaming job.

    ``until="end"`` processes all available input and then publishes the windows that are still open.
    ``until="idle"`` processes the same input but leaves those windows open for a later run. ``until="stopped"`` keeps
    running, with ``trigger_every`` as the trigger interval. A run always resumes from the last run on the same output.

    A backlog is committed in batches of ``files_per_batch`` files, or of a bounded byte size if unset, and its files
    may arrive in any order. Nothing is published until the whole backlog is read, so each result is written once.

    Processing-time jobs retain their parsed input so they can accept a row however far the reader's clock has moved
    backward. ``retention`` limits how much history is kept before the last publication. Rows that arrive later with
    older timestamps are quarantined.

    A job with two input streams waits for the slower one. ``max_lag`` caps how far the job may lag behind the faster
    one, so an idle stream cannot block windows from closing. Rows that later arrive for those windows produce
    corrections. These need the other stream's full history, so ``max_lag`` cannot be combined with ``retention``.

    Jobs with text output also print up to ``echo`` lines per batch to the console.
    """

    until: str = "end"
    files_per_batch: int | None = None
    trigger_every: Duration = "10 seconds"
    retention: Duration | None = None
    echo: int = 0
    max_lag: Duration | None = None

    def __post_init__(self) -> None:
        if self.until not in TERMINATION_MODES:
            raise ValueError(
                f"until must be one of {TERMINATION_MODES}, got {self.until!r}"
            )
        if self.max_lag is not None and self.retention is not None:
            raise ValueError(
                "max_lag cannot be combined with a retention, since corrections need all earlier input"
            )

    def writer(self, stream_df: DataFrame, checkpoint_dir: str) -> DataStreamWriter:
        """Create a stream writer with this run's trigger."""
        writer = stream_df.writeStream.option("checkpointLocation", checkpoint_dir)
        if self.until == "stopped":
            return writer.trigger(processingTime=format_interval(self.trigger_every))
        return writer.trigger(availableNow=True)

    def finish(self, table: UpsertTable) -> DataFrame:
        """Read a job's upsert table. At end of input, first compact it into a plain Parquet table."""
        if self.until == "end":
            table.consolidate()
        return table.read()


@dataclass(frozen=True)
class Consumer:
    """A stream, the folder containing its checkpoint, and its batch handler, which may receive replayed batches."""

    stream: DataFrame
    folder: str
    handle: BatchHandler
    output_mode: str = "append"


def read_checkpoint_id(spark: SparkSession, folder: str) -> uuid.UUID:
    """Read the ID that Spark assigned to the checkpoint in ``folder``. Batch IDs are unique only within a checkpoint."""
    return uuid.UUID(
        json.loads(
            FileSystemClient(spark, folder).read_text(f"{folder}/checkpoint/metadata")
        )["id"]
    )


def run_writers(
    writers: Sequence[DataStreamWriter],
    should_stop: Callable[[Sequence[StreamingQuery]], bool] | None = None,
) -> None:
    """Run queries concurrently until all terminate or ``should_stop`` returns true. If one fails, all are stopped."""
    with ExitStack() as stack:
        active_queries = []
        for writer in writers:
            active_queries.append(writer.start())
            stack.callback(_stop_gracefully, active_queries[-1])
        while active_queries and not (should_stop and should_stop(active_queries)):
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]


def _stop_gracefully(query: StreamingQuery) -> None:
    """Stop the query, waiting briefly for the in-flight batch so that the next run need not replay it."""
    deadline = time.monotonic() + _STOP_TIMEOUT_SECONDS
    last_batch_id = _get_last_completed_batch_id(query)
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and time.monotonic() < deadline
    ):
        if _get_last_completed_batch_id(query) != last_batch_id:
            break
        time.sleep(_POLL_SECONDS)
    query.stop()


def _get_last_completed_batch_id(query: StreamingQuery) -> int | None:
    progress = query.lastProgress if query.isActive else None
    return progress.batchId if progress else None


def run_consumers(run: Run, *consumers: Consumer) -> None:
    """Run each consumer's handler on its stream's micro-batches, with batch IDs starting at 1.

    If a stream produces no batches, its handler receives an empty batch 0, so that a job's outputs exist after its
    first run. Handler exceptions are re-raised without Spark's exception wrapper.
    """
    errors: list[Exception] = []
    handled_folders: set[str] = set()

    def build_writer(consumer: Consumer) -> DataStreamWriter:
        spark = consumer.stream.sparkSession

        def process_batch(batch_df: DataFrame, spark_batch_id: int) -> None:
            try:
                if consumer.folder not in handled_folders:
                    handled_folders.add(consumer.folder)
                    pin_checkpoint(
                        spark,
                        consumer.folder,
                        read_checkpoint_id(spark, consumer.folder),
                    )
                with short_lived_storage():
                    consumer.handle(batch_df, spark_batch_id + 1)
            except Exception as error:
                errors.append(error)
                raise

        checkpoint_dir = f"{consumer.folder}/checkpoint"
        return (
            run.writer(consumer.stream, checkpoint_dir)
            .outputMode(consumer.output_mode)
            .foreachBatch(process_batch)
        )

    try:
        run_writers([build_writer(consumer) for consumer in consumers])
    except StreamingQueryException:
        if errors:
            raise errors[0] from None
        raise
    for consumer in consumers:
        if consumer.folder not in handled_folders:
            consumer.handle(
                create_empty_df(consumer.stream.sparkSession, consumer.stream.schema), 0
            )


def append_to_folder(
    run: Run, stream_df: DataFrame, folder: str, checkpoint_dir: str, *partition_by: str
) -> DataFrame:
    """Append a stream to a Parquet folder using Spark's exactly-once file sink, and read the folder back."""
    run_writers(
        [
            run.writer(stream_df, checkpoint_dir)
            .format("parquet")
            .option("path", folder)
            .partitionBy(*partition_by)
        ]
    )
    return (
        stream_df.sparkSession.read.schema(stream_df.schema)
        .parquet(folder)
        .select(*stream_df.columns)
    )
