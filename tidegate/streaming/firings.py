"""A log of window firings under allowed lateness: initial counts and their corrections."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql.functions import col, lit

from tidegate.operators.lateness import (
    WindowRule,
    compute_window_firings,
    with_lateness_status,
)
from tidegate.sinks.tables import Table, from_metadata
from tidegate.streaming.closing import MIN_TIMESTAMP, WindowClosePolicy, TimeSpan
from tidegate.streaming.intake import Ingestor


@dataclass(frozen=True)
class _CommitMetadata:
    """The ingestor's ``records`` and ``last_seq`` at commit time, plus three window boundaries in epoch microseconds.

    ``closed``, ``fired`` and ``expired`` are the times up to which windows had been closed by the watermark, had fired
    and had expired. ``fired`` is later than ``closed`` only if the input appeared to have ended.
    """

    records: int = 0
    last_seq: int | None = None
    closed: int = MIN_TIMESTAMP
    fired: int = MIN_TIMESTAMP
    expired: int = MIN_TIMESTAMP


class FiringLog(Table):
    """An append-only table with the output schema of ``compute_window_firings``."""

    def advance(
        self,
        ingestor: Ingestor,
        rule: WindowRule,
        keys: Sequence[str],
        end_of_input: bool,
    ) -> None:
        """Append the firings triggered by newly closed windows and late records since the last write.

        At end of input, open windows also fire. They fire again if more input arrives later.
        """
        last_commit = from_metadata(_CommitMetadata, self.notes())
        progress = ingestor.progress()
        policy = WindowClosePolicy(rule.size, rule.delay)
        closed = policy.closed_until([progress.clock])
        fired = policy.begun_until([progress.clock]) if end_of_input else closed
        correctable_span = TimeSpan(last_commit.expired, fired)
        may_have_corrections = (
            progress.records > last_commit.records and not correctable_span.is_empty
        )
        if self.versions and fired <= last_commit.fired and not may_have_corrections:
            return

        events = ingestor.rows(ingestor.batches_from(last_commit.expired, progress))
        classified = with_lateness_status(events, rule).filter(
            correctable_span.holds("window_start")
        )
        firings = compute_window_firings(events.view(classified), keys)
        is_newly_closed = TimeSpan(last_commit.closed, fired).holds("window_start")
        is_new_correction = col("trigger_seq") > lit(last_commit.last_seq)
        expired = (
            MIN_TIMESTAMP
            if progress.clock is None
            else policy.window_start(progress.clock - rule.expires_after)
        )
        new_commit = _CommitMetadata(
            progress.records, progress.last_seq, closed, fired, expired
        )
        self.write(
            firings.filter(is_newly_closed | is_new_correction), **asdict(new_commit)
        )
        ingestor.forget_before(expired)
