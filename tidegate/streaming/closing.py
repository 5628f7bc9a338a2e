"""Determine which windows are closed from a stream's input clocks. All times are epoch microseconds."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tidegate.functions.durations import Duration, to_micros, window_size_micros
from tidegate.functions.times import timestamp_literal

# Sentinel that is earlier than any valid record timestamp.
MIN_TIMESTAMP = -(1 << 62)


@dataclass(frozen=True)
class TimeSpan:
    """The half-open time interval ``[start, end)``."""

    start: int
    end: int

    @property
    def is_empty(self) -> bool:
        return self.start >= self.end

    def holds(self, col: str) -> Column:
        """Return a predicate that tests whether ``col`` is in the interval and supports Parquet predicate pushdown."""
        if self.is_empty:
            return lit(False)
        before_end = F.col(col) < timestamp_literal(self.end)
        return (
            before_end
            if self.start <= MIN_TIMESTAMP
            else before_end & (F.col(col) >= timestamp_literal(self.start))
        )

    def widened(self, before: Duration, after: Duration) -> TimeSpan:
        """Return the interval extended by ``before`` and ``after``. An empty interval is unchanged."""
        return (
            self
            if self.is_empty
            else TimeSpan(self.start - to_micros(before), self.end + to_micros(after))
        )


@dataclass(frozen=True)
class WindowClosePolicy:
    """Closes a tumbling window of ``size`` once every input's clock is ``wait`` plus ``reach`` past its end.

    Rows up to ``history`` before a window (lookback) or ``reach`` after it (lookahead) can affect its result. If
    ``reopens`` is set, a late row triggers a correction to its published window; otherwise the operator drops it.
    ``max_lag``, if set, caps how far any clock is considered to lag behind the most advanced one.
    """

    size: Duration
    wait: Duration
    reach: Duration = "0 seconds"
    history: Duration = "0 seconds"
    reopens: bool = False
    max_lag: Duration | None = None

    def window_start(self, timestamp: int) -> int:
        """Return the start of the window containing ``timestamp``."""
        return timestamp - timestamp % window_size_micros(self.size)

    def first_affected(self, timestamp: int) -> int:
        """Return the start of the earliest window that a row at ``timestamp`` can affect."""
        return self.window_start(timestamp - to_micros(self.reach))

    def affected(self, earliest: int, latest: int) -> TimeSpan:
        """Return the range of windows that rows between ``earliest`` and ``latest`` can affect."""
        return TimeSpan(
            self.first_affected(earliest),
            self.begun_until([latest + to_micros(self.history)]),
        )

    def closed_until(self, clocks: Sequence[int | None]) -> int:
        """Return the end of the latest closed window. An input with no clock is treated as infinitely behind."""
        known_clocks = [clock for clock in clocks if clock is not None]
        candidates = [] if None in clocks else [min(known_clocks)]
        if known_clocks and self.max_lag is not None:
            candidates.append(max(known_clocks) - to_micros(self.max_lag))
        return (
            self.first_affected(max(candidates) - to_micros(self.wait))
            if candidates
            else MIN_TIMESTAMP
        )

    def begun_until(self, clocks: Sequence[int | None]) -> int:
        """Return the end of the latest non-empty window."""
        ends = (
            self.window_start(clock) + window_size_micros(self.size)
            for clock in clocks
            if clock is not None
        )
        return max(ends, default=MIN_TIMESTAMP)
