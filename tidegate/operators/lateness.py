"""Per-record watermarks and late-data classification.

A record's watermark is the maximum ``event_time`` among the records with a lower ``seq``, minus a delay. The
record is *on time* if its watermark is before its window's end, *late* if it is within the allowed lateness after
that, and *dropped* otherwise. Unlike Spark's built-in watermark, which advances once per micro-batch, the result
does not depend on how the records are batched.

Computing every watermark would require a global sort, but classification only needs each window's
*closing record*: the first record whose event time is far enough past the window's end. Any record of that window
that arrives after the closing record is late.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    shiftright,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from tidegate.functions.durations import Duration, to_micros, window_size_micros
from tidegate.functions.times import (
    floor_div,
    subtract_duration,
    window_index,
    window_start,
)
from tidegate.operators.running import (
    max_before,
    min_before,
    sum_before,
    with_running_columns,
)
from tidegate.plans.scratch import SizedTable, Stored, ensure_sized
from tidegate.plans.skew import lookup_join

ON_TIME, LATE, DROPPED = STATUSES = ("on_time", "late", "dropped")


@dataclass(frozen=True)
class WindowRule:
    """Window size, watermark delay and allowed lateness."""

    size: Duration
    delay: Duration = "10 seconds"
    lateness: Duration = "0 seconds"

    @property
    def fires_after(self) -> int:
        """Event-time offset from a window's end, in microseconds, at which the window fires."""
        return to_micros(self.delay)

    @property
    def expires_after(self) -> int:
        """Event-time offset from a window's end, in microseconds, at which the window expires."""
        return to_micros(self.delay) + to_micros(self.lateness)

    @property
    def margins(self) -> dict[str, int]:
        """Firing and expiry offsets, keyed by their output column in :func:`find_window_closing_records`."""
        return {"fired_by": self.fires_after, "expired_by": self.expires_after}


def with_prior_max_event_time(events: DataFrame | SizedTable) -> DataFrame:
    """Add ``time_seen``, the maximum event time of all preceding records; null for the first record."""
    return with_running_columns(events, [], ["seq"], time_seen=max_before("event_time"))


def with_watermark(events: DataFrame | SizedTable, delay: Duration) -> DataFrame:
    """Add the ``watermark`` in effect when each record arrived; null for the first record."""
    return (
        with_prior_max_event_time(events)
        .withColumn("watermark", subtract_duration("time_seen", delay))
        .drop("time_seen")
    )


def with_assigned_time(events: DataFrame | SizedTable) -> DataFrame:
    """Add ``assigned_time``, the non-decreasing running maximum of event time, including the current record."""
    return (
        with_prior_max_event_time(events)
        .withColumn("assigned_time", greatest("event_time", "time_seen"))
        .drop("time_seen")
    )


def with_assigned_window(events: DataFrame | SizedTable, size: Duration) -> DataFrame:
    """Add the ``window_start`` of each record's :func:`with_assigned_time`, without sorting the records.

    The assigned window is a step function of ``seq`` that increases at a window's first record, unless a later window
    has already started. Steps are grouped into equal-width ``seq`` buckets and joined to the records by bucket.
    """
    events = ensure_sized(events).df
    windows = events.groupBy((-window_index("event_time", size)).alias("windows_back"))
    seq_bounds_df = windows.agg(F.min("seq").alias("first"), F.max("seq").alias("last"))
    seq_bounds = Stored(
        seq_bounds_df,
        lowest=zeroifnull(F.min("first")),
        highest=zeroifnull(F.max("last")),
    )
    min_seq = seq_bounds.metrics["lowest"]
    max_seq = seq_bounds.metrics["highest"]
    bucket_bits = min(((max_seq - min_seq) // max(seq_bounds.rows, 1)).bit_length(), 63)

    running_df = with_running_columns(
        seq_bounds, [], ["windows_back"], overtaken=min_before("first")
    )
    end_seq = coalesce(col("overtaken") - 1, lit(max_seq))
    bucket_ids = sequence(
        shiftright("first", bucket_bits), shiftright(end_seq, bucket_bits)
    )
    steps_df = running_df.filter(col("first") <= end_seq).withColumn(
        "_stretch", explode(bucket_ids)
    )
    lookup_df = steps_df.groupBy("_stretch").agg(
        collect_list(struct("first", "windows_back")).alias("_steps")
    )
    bucketed_df = events.withColumn("_stretch", shiftright("seq", bucket_bits))
    current_step = array_max(
        F.filter("_steps", lambda step: step["first"] <= col("seq"))
    )
    start = timestamp_micros(-current_step["windows_back"] * window_size_micros(size))
    return lookup_join(bucketed_df, seq_bounds.derive(lookup_df), ["_stretch"]).select(
        *events.columns, start.alias("window_start")
    )


def find_window_closing_records(
    events: DataFrame,
    size: Duration,
    margins: Mapping[str, int],
    detail_columns: Sequence[str] = (),
) -> SizedTable:
    """For each non-empty window, find the lowest ``seq`` whose event time is at least each margin past its end.

    ``margins`` maps output column names to offsets in microseconds. A column is null if no record has reached its
    offset. With ``detail_columns``, it is a struct of the closing record's ``seq`` and those columns.
    """
    first_record = F.min("seq")
    if detail_columns:
        first_record = struct(
            first_record.alias("seq"),
            *(min_by(name, "seq").alias(name) for name in detail_columns),
        )
    timeline = Stored(_build_closing_timeline(events, size, margins, first_record))
    running_df = with_running_columns(
        timeline, [], ["windows_back"], **{name: min_before(name) for name in margins}
    )
    start = timestamp_micros(-col("windows_back") * window_size_micros(size))
    return timeline.view(
        running_df.filter("has_record").select(start.alias("window_start"), *margins)
    )


def _build_closing_timeline(
    events: DataFrame, size: Duration, margins: Mapping[str, int], first_record: Column
) -> DataFrame:
    """For each window and margin, find the first record whose event time minus the margin falls in the window.

    That record closes every earlier window. Windows are indexed in reverse so that a running minimum finds each
    window's closing record. The margins split each window into a few segments whose records all close the same
    windows, so records are pre-aggregated to one per segment before the shuffle and are never sorted.
    """
    size_micros = window_size_micros(size)
    event_micros = unix_micros("event_time")
    distinct_margins = sorted({0, *margins.values()})
    boundary_offsets = (
        pmod(event_micros - boundary, lit(size_micros))
        for boundary in sorted({margin % size_micros for margin in distinct_margins})
    )
    segments_df = events.groupBy(
        (event_micros - reduce(least, boundary_offsets)).alias("part_start")
    ).agg(first_record.alias("record"))
    margin, record = col("margin"), col("record")
    return (
        segments_df.withColumn("margin", explode(lit(distinct_margins)))
        .groupBy(
            (-floor_div(col("part_start") - margin, size_micros)).alias("windows_back")
        )
        .agg(
            bool_or(margin == 0).alias("has_record"),
            *(
                F.min(when(margin == value, record)).alias(name)
                for name, value in margins.items()
            ),
        )
    )


def with_lateness_status(
    events: DataFrame | SizedTable,
    rule: WindowRule,
    prior_max_micros: int | None = None,
    trusted: Column | None = None,
    *,
    time: Column | str = "event_time",
    order: Column | str = "seq",
) -> DataFrame:
    """Add each record's ``window_start`` and its ``status``: on time, late or dropped.

    ``time`` is the event time and ``order`` the arrival order; neither may be null. Records that tie on ``order`` do
    not affect each other's watermark. ``prior_max_micros`` is the maximum event time, in epoch microseconds, of any
    records that preceded this input. If ``trusted`` is given, only records matching that predicate advance the
    watermark. An unsized input is materialized first because it is read twice.
    """
    order = col(order) if isinstance(order, str) else order
    windowed_df = ensure_sized(events).df.withColumn(
        "window_start", window_start(time, rule.size)
    )
    trusted_df = (
        (windowed_df if trusted is None else windowed_df.filter(trusted))
        .select(time, order)
        .toDF("event_time", "seq")
    )
    closing_records = find_window_closing_records(trusted_df, rule.size, rule.margins)

    def arrived_after(closing_column: str) -> Column:
        is_after = col(closing_column) < order
        if prior_max_micros is None:
            return is_after
        return is_after | (
            unix_micros("window_start")
            <= prior_max_micros
            - rule.margins[closing_column]
            - window_size_micros(rule.size)
        )

    status = (
        when(arrived_after("expired_by"), DROPPED)
        .when(arrived_after("fired_by"), LATE)
        .otherwise(ON_TIME)
    )
    return lookup_join(windowed_df, closing_records, ["window_start"]).select(
        *windowed_df.columns, status.alias("status")
    )


def drop_late(events: DataFrame | SizedTable, rule: WindowRule) -> DataFrame:
    """Keep the records whose window had not expired when they arrived, and add their ``window_start``."""
    return (
        with_lateness_status(events, rule)
        .filter(col("status") != DROPPED)
        .drop("status")
    )


def compute_window_firings(
    classified: DataFrame | SizedTable, keys: Sequence[str]
) -> DataFrame:
    """Compute the count emitted by each window firing, given the output of :func:`with_lateness_status`.

    Firing 0 counts the on-time records, if there are any. The k-th late record triggers firing k, which emits the
    cumulative count and identifies that record in ``trigger_seq``.
    """
    group_keys = [*keys, "window_start"]
    trigger_seq = when(col("status") == LATE, col("seq")).alias("trigger_seq")

    def count_by_trigger(df: DataFrame) -> DataFrame:
        return (
            df.filter(col("status") != DROPPED)
            .groupBy(*group_keys, trigger_seq)
            .agg(count("*").alias("added"))
        )

    increments = (
        classified.derive(count_by_trigger(classified.df))
        if isinstance(classified, SizedTable)
        else count_by_trigger(classified)
    )
    is_late = col("trigger_seq").isNotNull().cast("long")
    totals_df = with_running_columns(
        increments,
        group_keys,
        ["trigger_seq"],
        counted=sum_before("added"),
        fired=sum_before(is_late),
    )
    return totals_df.select(
        *group_keys,
        (col("fired") + is_late).alias("firing"),
        "trigger_seq",
        (col("counted") + col("added")).alias("cnt"),
    )
