"""Ingestion stage of a streaming job: parse each micro-batch once and commit it as typed rows.

Downstream stages read those rows and the progress metadata committed with them, so they can be retried after any
failure. Batches are *sealed* (marked ready to publish) before they are read. Batches between two seals may arrive in
any order, since they are processed together in ``seq`` order.
"""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import groupby, takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    unix_micros,
    when,
)

from tidegate.functions.durations import Duration, to_micros
from tidegate.operators.changes import (
    deduplicate_messages,
    merge_bitmaps,
    build_offset_bitmaps,
    offset_word_index,
)
from tidegate.operators.ingest import ErrorPolicy
from tidegate.operators.running import max_before, sum_before, with_running_columns
from tidegate.plans.scratch import SizedTable, Stored, short_lived_storage
from tidegate.plans.skew import semi_join
from tidegate.sinks.tables import (
    Metadata,
    SplitTables,
    UpsertTable,
    from_metadata,
    create_empty_df,
)
from tidegate.streaming.runs import Consumer, Run, run_consumers

_QUARANTINE_COLUMNS = ("seq", "reason", "raw_text")
_SEAL_FILE = "_sealed"
_TOPIC_POSITION_COLUMNS = ("topic_partition", "topic_offset")

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestionProgress:
    """Snapshot of an ingestor's progress after a batch. Timestamps are epoch microseconds.

    ``clock`` is the maximum timestamp so far, and ``records`` is the cumulative count of accepted records.
    ``earliest``, ``first_seq`` and ``quarantined`` are this batch's minimum timestamp, minimum ``seq`` and invalid
    record count. The ``_before`` fields hold the values before this batch, and the ``sealed_`` fields hold the values
    at the last seal before it.
    """

    version: int = 0
    batch: int = -1
    first_seq: int | None = None
    last_seq: int | None = None
    earliest: int | None = None
    clock: int | None = None
    clock_before: int | None = None
    records: int = 0
    records_before: int = 0
    quarantined: int = 0
    sealed_version: int = 0
    sealed_seq: int | None = None
    sealed_clock: int | None = None

    @property
    def accepted(self) -> int:
        """Number of records accepted in this batch."""
        return self.records - self.records_before


class Ingestor:
    """Commits micro-batches of a parsed stream to the ``accepted`` and ``quarantine`` tables in ``folder``.

    Accepted rows keep ``seq``, ``time`` and ``columns``, and the ``time`` column advances the clock. Event-time results
    depend on arrival order, so a record that arrives after a seal with a ``seq`` in the sealed range is quarantined as
    ``out_of_order``. Live sources have no ``seq``, so their sequence numbers are assigned here.

    :param trusted: predicate selecting the rows that may advance the clock.
    :param needed: predicate selecting the valid rows to store.
    :param combine: pre-aggregates each batch before it is stored, for jobs that do not need individual rows.
    :param retention: how far a row may lag behind the sealed clock. Older rows are quarantined as
        ``beyond_retention``, which lets the job evict the history required to process them.
    """

    quarantine_columns: Sequence[str] = _QUARANTINE_COLUMNS

    def __init__(
        self,
        parsed_df: DataFrame,
        folder: str,
        time: str,
        columns: Sequence[str] = (),
        on_error: str = "quarantine",
        *,
        trusted: Column | None = None,
        needed: Column | None = None,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        retention: Duration | None = None,
    ):
        self.stream = parsed_df
        self.folder = folder
        self.retention = retention
        self._time = time
        self._columns = ["seq", time, *columns]
        self._policy = ErrorPolicy(on_error)
        self._trusted = lit(True) if trusted is None else trusted
        self._needed = lit(True) if needed is None else needed
        self._combine = combine
        self._tables = SplitTables(
            parsed_df.sparkSession, folder, ["quarantine", "accepted"]
        )
        self._accepted = self._tables["accepted"]

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch, skipping replays of batches that are already committed."""
        if batch_id <= self._tables.last_batch:
            return
        if self._combine:
            batch_df = self._combine(batch_df)
        if "seq" not in batch_df.columns:
            batch_df = _add_sequence_numbers(
                batch_df, after=self.progress().last_seq or 0
            )
        self._commit(
            self._screened(batch_df.select(*self._columns, "reason", "raw_text")),
            batch_id,
        )
        progress = self.progress()
        _log.info(
            "%s: batch %d has %d good and %d bad rows",
            self.folder,
            batch_id,
            progress.accepted,
            progress.quarantined,
        )

    def seal(self) -> IngestionProgress:
        """Mark the committed batches as ready to publish and return the current progress."""
        progress = self.progress()
        if progress.version and not self._is_sealed(progress):
            self._accepted.files.write_text(self._seal_path(progress), "")
        return progress

    def progress(self, version: int | None = None) -> IngestionProgress:
        """Return the progress as of a version of the accepted table, by default the latest."""
        return from_metadata(IngestionProgress, self._accepted.notes(version))

    def batches_after(
        self, version: int, end_batch: IngestionProgress
    ) -> list[IngestionProgress]:
        """Return the batches committed after ``version``, up to and including ``end_batch``, oldest first."""
        return self._newest_batches(end_batch, lambda batch: batch.version > version)

    def batches_from(
        self, time: int, end_batch: IngestionProgress
    ) -> list[IngestionProgress]:
        """Return the batches covering every record at or after ``time`` and all arrivals since the first such record."""
        first_seqs: list[int] = []

        def is_required(batch: IngestionProgress) -> bool:
            required = (batch.clock is not None and batch.clock >= time) or (
                batch.last_seq is not None
                and any(seq < batch.last_seq for seq in first_seqs)
            )
            if self._time == "event_time" and batch.first_seq is not None:
                first_seqs.append(batch.first_seq)
            return required

        return self._newest_batches(end_batch, is_required)

    def earliest_since(self, version: int, end_batch: IngestionProgress) -> int | None:
        """Return the minimum timestamp in :meth:`batches_after`, or ``None`` if there is none."""
        timestamps = (
            batch.earliest for batch in self.batches_after(version, end_batch)
        )
        return min(
            (timestamp for timestamp in timestamps if timestamp is not None),
            default=None,
        )

    def rows(self, batches: Sequence[IngestionProgress]) -> SizedTable:
        """Read the accepted rows of the given batches."""
        if not self._accepted.versions:
            template_df = self.stream.withColumn("seq", lit(None).cast("long"))
            return SizedTable(
                create_empty_df(
                    self.stream.sparkSession, template_df.select(*self._columns).schema
                ),
                0,
            )
        accepted_df = self._accepted.read_versions(batch.version for batch in batches)
        return SizedTable(accepted_df, sum(batch.accepted for batch in batches))

    def drain(
        self, after_batch_id: int
    ) -> Iterator[tuple[IngestionProgress, SizedTable]]:
        """Yield the progress and rows after ``after_batch_id``, grouped by seal, then evict all accepted rows."""
        pending = self._newest_batches(
            self.progress(), lambda batch: batch.batch > after_batch_id
        )
        for _, group in groupby(pending, lambda batch: batch.sealed_version):
            batches = list(group)
            yield replace(batches[-1], clock_before=batches[0].clock_before), self.rows(
                batches
            )
        self._accepted.forget(self._accepted.versions)

    def forget_before(self, time: int) -> None:
        """Evict the batches that :meth:`batches_from` will not return for ``time`` or any later timestamp."""
        retained = self.batches_from(time, progress := self.progress())
        min_version = retained[0].version if retained else progress.version
        self._accepted.forget(
            version for version in self._accepted.versions if version < min_version
        )

    def _newest_batches(
        self,
        end_batch: IngestionProgress,
        predicate: Callable[[IngestionProgress], bool],
    ) -> list[IngestionProgress]:
        """Return the consecutive batches that end at ``end_batch`` and all satisfy ``predicate``, oldest first."""
        versions = (
            version
            for version in self._accepted.versions[::-1]
            if version <= end_batch.version
        )
        return list(takewhile(predicate, map(self.progress, versions)))[::-1]

    def _seal_path(self, batch: IngestionProgress) -> str:
        return f"{self._accepted.folder(batch.version)}/{_SEAL_FILE}"

    def _is_sealed(self, batch: IngestionProgress) -> bool:
        return self._accepted.files.exists(self._seal_path(batch))

    def _standing(self) -> IngestionProgress:
        """Return the starting progress for the next batch, including any seal on the latest batch."""
        progress = self.progress()
        if not self._is_sealed(progress):
            return progress
        return replace(
            progress,
            sealed_version=progress.version,
            sealed_seq=progress.last_seq,
            sealed_clock=progress.clock,
        )

    def _screened(self, batch_df: DataFrame) -> DataFrame:
        """Flag rows for quarantine if they are out of order or beyond the retention period."""
        progress = self._standing()
        if self._time == "event_time" and progress.sealed_seq is not None:
            reason = "out_of_order"
            is_late = col("seq") <= progress.sealed_seq
        elif self.retention is not None and progress.sealed_clock is not None:
            reason = "beyond_retention"
            is_late = unix_micros(self._time) < progress.sealed_clock - to_micros(
                self.retention
            )
        else:
            return batch_df
        is_rejected = col("reason").isNull() & is_late
        error_cols = {
            "reason": lit(reason),
            "raw_text": to_json(struct(*self._columns)),
        }
        return batch_df.withColumns(
            {
                name: when(is_rejected, expr).otherwise(col(name))
                for name, expr in error_cols.items()
            }
        )

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        is_valid = col("reason").isNull()
        trusted_micros = when(is_valid & self._trusted, unix_micros(self._time))
        metrics = {
            "first_seq": F.min("seq"),
            "last_seq": F.max("seq"),
            "earliest": F.min(trusted_micros),
            "latest": F.max(trusted_micros),
            "accepted": count_if(is_valid),
            "quarantined": count("reason"),
        }
        self._tables.write(
            batch_df,
            when(~is_valid, "quarantine").when(self._needed, "accepted"),
            columns={"accepted": self._columns, "quarantine": self.quarantine_columns},
            metrics=metrics | self._policy.metrics(),
            review=self._progress_after,
            batch=batch_id,
        )

    def _progress_after(self, metrics: Metadata) -> Metadata:
        """Build the commit metadata for a written batch. Raises if the batch violates the error policy."""
        self._policy.enforce(metrics)
        previous = self._standing()
        updated = replace(
            previous,
            version=previous.version + 1,
            first_seq=metrics["first_seq"],
            last_seq=_max_or_none(previous.last_seq, metrics["last_seq"]),
            earliest=metrics["earliest"],
            clock=_max_or_none(previous.clock, metrics["latest"]),
            clock_before=previous.clock,
            records=previous.records + metrics["accepted"],
            records_before=previous.records,
            quarantined=metrics["quarantined"],
        )
        return asdict(updated)


class DeduplicatingIngestor(Ingestor):
    """Deduplicates a topic by partition and offset, keeping the first delivery whether or not it is valid.

    Offsets are tracked permanently as bitmaps in the ``seen`` table. Only sealed batches are recorded there, since a
    later batch may still contain an earlier delivery. Until then, duplicates across batches are removed on read.
    """

    quarantine_columns = (*_QUARANTINE_COLUMNS, *_TOPIC_POSITION_COLUMNS)

    def __init__(
        self,
        parsed_df: DataFrame,
        folder: str,
        time: str,
        columns: Sequence[str],
        on_error: str,
    ):
        super().__init__(
            parsed_df, folder, time, [*columns, *_TOPIC_POSITION_COLUMNS], on_error
        )
        self._seen = UpsertTable(
            parsed_df.sparkSession, f"{folder}/seen", merge_bitmaps
        )

    def seal(self) -> IngestionProgress:
        progress = super().seal()
        self._remember(progress.version)
        return progress

    def batches_from(
        self, time: int, end_batch: IngestionProgress
    ) -> list[IngestionProgress]:
        batches = super().batches_from(time, end_batch)
        return batches and self.batches_after(batches[0].sealed_version, end_batch)

    def rows(self, batches: Sequence[IngestionProgress]) -> SizedTable:
        accepted = super().rows(batches)
        if len({batch.sealed_version for batch in batches}) == len(batches):
            return accepted
        deduplicated_df = deduplicate_messages(
            self._deliveries([batch.version for batch in batches])
        )
        return accepted.derive(
            deduplicated_df.filter(col("reason").isNull()).select(*accepted.df.columns)
        )

    def _deliveries(self, versions: Sequence[int]) -> DataFrame:
        accepted_df, quarantined_df = (
            self._tables[name].read_versions(versions)
            for name in ("accepted", "quarantine")
        )
        return accepted_df.unionByName(
            quarantined_df.drop("raw_text"), allowMissingColumns=True
        )

    def _remember(self, sealed_version: int) -> None:
        if versions := range(
            self._seen.notes().get("through", 0) + 1, sealed_version + 1
        ):
            self._seen.write(
                build_offset_bitmaps(self._deliveries(versions)), through=sealed_version
            )

    def _screened(self, batch_df: DataFrame) -> DataFrame:
        self._remember(self._standing().sealed_version)
        batch_df = super()._screened(batch_df)
        if not self._seen.versions:
            return deduplicate_messages(batch_df)
        messages_df = Stored(batch_df).df
        keys_df = messages_df.select("topic_partition", offset_word_index())
        return deduplicate_messages(
            messages_df,
            self._seen.read(
                lambda bitmaps_df: semi_join(bitmaps_df, keys_df, keys_df.columns)
            ),
        )


def _add_sequence_numbers(batch_df: DataFrame, after: int) -> DataFrame:
    """Add a ``seq`` column starting at ``after + 1``, ordered by ``position`` with ties broken by read order.

    Timestamps can decrease within a topic partition, so each is replaced with the partition's running maximum to
    preserve offset order.
    """
    records = Stored(batch_df.withColumn("_line", monotonically_increasing_id()))
    order_cols = [
        f"position.{name}" for name in batch_df.schema["position"].dataType.names
    ]
    if "position.offset" in order_cols:
        running_max_df = with_running_columns(
            records,
            ["topic_partition"],
            ["topic_offset", order_cols[0]],
            _latest=max_before(order_cols[0]),
        )
        monotonic_position = col("position").withField(
            "appended", greatest(order_cols[0], "_latest")
        )
        records = Stored(running_max_df.withColumn("position", monotonic_position))
    numbered_df = with_running_columns(
        records, [], [*order_cols, "_line"], seq=sum_before(lit(1))
    )
    return numbered_df.withColumn("seq", col("seq") + after + 1)


def _max_or_none(*values: int | None) -> int | None:
    return max((value for value in values if value is not None), default=None)


def run_ingestors(
    run: Run, ingestors: Sequence[Ingestor], publish: Callable[[bool], None]
) -> None:
    """Run one query per ingestor and call ``publish`` when all terminate. Live runs also publish after every batch.

    ``publish`` receives an end-of-input flag. It must depend only on committed state, so that repeated calls are
    idempotent.
    """
    publish_lock = threading.Lock()

    def seal_and_publish(end_of_input: bool) -> None:
        with publish_lock, short_lived_storage():
            for ingestor in ingestors:
                ingestor.seal()
            publish(end_of_input)

    def build_consumer(ingestor: Ingestor) -> Consumer:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            ingestor.take(batch_df, batch_id)
            if run.until == "stopped":
                seal_and_publish(False)

        return Consumer(ingestor.stream, ingestor.folder, process_batch)

    run_consumers(run, *map(build_consumer, ingestors))
    seal_and_publish(run.until == "end")
