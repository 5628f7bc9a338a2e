"""Results table that stores a stream's closed windows and tracks publishing progress."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, explode, lit, sign, unix_micros

from tidegate.functions.durations import to_micros
from tidegate.plans.scratch import SizedTable, Stored
from tidegate.sinks.tables import Table, from_metadata
from tidegate.streaming.closing import MIN_TIMESTAMP, WindowClosePolicy, TimeSpan
from tidegate.streaming.intake import Ingestor, IngestionProgress

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ClosedWindows:
    """The time ``span`` of the windows to publish, and the ``rows`` needed from each input to compute them.

    ``records_before`` counts the records that arrived before all of those rows.
    """

    span: TimeSpan
    rows: list[SizedTable]
    records_before: int


@dataclass(frozen=True)
class _CommitMetadata:
    """Metadata stored with each commit to the results table.

    ``seen`` holds the version of each ingestor that the results were computed from. ``closed`` and ``published`` are
    the timestamps up to which windows have been closed and published. ``published`` is later only if open windows
    were flushed at an apparent end of input.
    """

    seen: list[int] = field(default_factory=list)
    closed: int = MIN_TIMESTAMP
    published: int = MIN_TIMESTAMP


class WindowResults(Table):
    """Table of closed-window results with a ``window_start`` column. Each window is appended exactly once.

    If a published window later changes, only the changed rows are written to the sibling ``corrections`` table, with
    ``change`` set to -1 for a retraction and 1 for an insertion. :meth:`read` applies these corrections.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.corrections = Table(spark, f"{self.path.rpartition('/')[0]}/corrections")

    def published(self) -> TimeSpan:
        """Return the time span covered by the published windows."""
        return TimeSpan(
            MIN_TIMESTAMP, from_metadata(_CommitMetadata, self.notes()).published
        )

    def read(self) -> DataFrame:
        return self._corrected(self.corrections.versions)

    def read_published(self) -> DataFrame:
        """Read the results with the stream's own corrections applied, excluding those from :meth:`amend`."""
        corrections = self.corrections
        return self._corrected(
            [
                version
                for version in corrections.versions
                if "seen" in corrections.notes(version)
            ]
        )

    def amend(self, target_df: DataFrame) -> None:
        """Write corrections so that the results match ``target_df``. Must not be called while the stream is running."""
        self.corrections.write(_compute_changelog(target_df, self.read()))

    def advance(
        self,
        ingestors: Sequence[Ingestor],
        policy: WindowClosePolicy,
        compute: Callable[[ClosedWindows], DataFrame],
        end_of_input: bool,
    ) -> None:
        """Publish the windows that have closed since the last commit, or all remaining windows at end of input."""
        last_commit = from_metadata(_CommitMetadata, self.notes())
        snapshots = [ingestor.progress() for ingestor in ingestors]
        input_versions = [progress.version for progress in snapshots]
        clocks = [progress.clock for progress in snapshots]
        closed_until = policy.closed_until(clocks)
        new_span = TimeSpan(
            last_commit.published,
            max(
                last_commit.published,
                policy.begun_until(clocks) if end_of_input else closed_until,
            ),
        )
        stale_span = _find_stale_windows(last_commit, policy, ingestors, snapshots)
        if self.versions and new_span.is_empty and stale_span.is_empty:
            return

        def compute_results(span: TimeSpan) -> DataFrame:
            return compute(
                _load_closed_windows(span, policy, ingestors, snapshots)
            ).filter(span.holds("window_start"))

        if (
            not stale_span.is_empty
            and self.corrections.notes().get("seen") != input_versions
        ):
            _log.warning(
                "%s: rows came for windows that were published already; correcting them",
                self.path,
            )
            existing_df = self.read().filter(stale_span.holds("window_start"))
            self.corrections.write(
                _compute_changelog(Stored(compute_results(stale_span)).df, existing_df),
                seen=input_versions,
            )
        self.write(
            compute_results(new_span),
            **asdict(_CommitMetadata(input_versions, closed_until, new_span.end)),
        )
        for ingestor in ingestors:
            _evict_expired_rows(ingestor, policy, closed_until)

    def _corrected(self, correction_versions: Sequence[int]) -> DataFrame:
        base_df = super().read()
        if not correction_versions:
            return base_df
        changes_df = base_df.withColumn("change", lit(1)).unionByName(
            self.corrections.read_versions(correction_versions)
        )
        return _consolidate_changes(changes_df).drop("change")


def _compute_changelog(new_df: DataFrame, old_df: DataFrame) -> DataFrame:
    return _consolidate_changes(
        new_df.withColumn("change", lit(1)).unionByName(
            old_df.withColumn("change", lit(-1))
        )
    )


def _consolidate_changes(changes_df: DataFrame) -> DataFrame:
    """Cancel out matching insertions and retractions, and return the remaining rows with their ``change``."""
    data_cols = changes_df.drop("change").columns
    net_df = changes_df.groupBy(*data_cols).agg(
        F.sum("change").cast("int").alias("change")
    )
    return net_df.withColumn(
        "change", explode(array_repeat(sign("change").cast("int"), F.abs("change")))
    )


def _find_stale_windows(
    last_commit: _CommitMetadata,
    policy: WindowClosePolicy,
    ingestors: Sequence[Ingestor],
    snapshots: Sequence[IngestionProgress],
) -> TimeSpan:
    """Return the span of published windows that may be affected by rows ingested since the last commit."""
    empty_span = TimeSpan(MIN_TIMESTAMP, MIN_TIMESTAMP)
    new_batches = [
        ingestor.batches_after(version, progress)
        for ingestor, version, progress in zip(ingestors, last_commit.seen, snapshots)
    ]
    min_timestamps = [
        batch.earliest
        for batches in new_batches
        for batch in batches
        if batch.earliest is not None
    ]
    if not min_timestamps:
        return empty_span
    if not policy.reopens:
        return TimeSpan(last_commit.closed, last_commit.published)
    late_span = TimeSpan(MIN_TIMESTAMP, last_commit.published + to_micros(policy.reach))
    if min(min_timestamps) >= late_span.end:
        return empty_span
    arrival_dfs = (
        ingestor.rows(batches).df.select("arrival_time")
        for ingestor, batches in zip(ingestors, new_batches)
    )
    late_df = reduce(DataFrame.union, arrival_dfs).filter(
        late_span.holds("arrival_time")
    )
    [(earliest, latest)] = late_df.agg(
        *(unix_micros(agg_fn("arrival_time")) for agg_fn in (F.min, F.max))
    ).collect()
    if earliest is None:
        return empty_span
    affected_span = policy.affected(earliest, latest)
    return TimeSpan(affected_span.start, min(affected_span.end, last_commit.published))


def _load_closed_windows(
    span: TimeSpan,
    policy: WindowClosePolicy,
    ingestors: Sequence[Ingestor],
    snapshots: Sequence[IngestionProgress],
) -> ClosedWindows:
    start = span.start - to_micros(policy.history)
    batches_per_input = [
        ingestor.batches_from(start, progress)
        for ingestor, progress in zip(ingestors, snapshots)
    ]
    tables = [
        ingestor.rows(batches)
        for ingestor, batches in zip(ingestors, batches_per_input)
    ]
    return ClosedWindows(
        span,
        tables,
        sum(batches[0].records_before for batches in batches_per_input if batches),
    )


def _evict_expired_rows(
    ingestor: Ingestor, policy: WindowClosePolicy, closed_until: int
) -> None:
    """Evict input rows that are no longer needed to compute any window."""
    if not policy.reopens:
        ingestor.forget_before(closed_until - to_micros(policy.history))
    elif ingestor.retention is not None:
        ingestor.forget_before(
            policy.window_start(closed_until - to_micros(ingestor.retention))
            - to_micros(policy.history)
        )
