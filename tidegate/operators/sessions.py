"""Sessionization by inactivity gap or by maximum session length."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    explode,
    inline,
    lag,
    lit,
    sort_array,
    struct,
    transform,
    unix_micros,
    when,
)

from tidegate.functions.durations import Duration
from tidegate.functions.times import add_duration, window_index
from tidegate.operators.running import last_before, with_running_columns
from tidegate.plans.scratch import Stored
from tidegate.plans.skew import lookup_join
from tidegate.session import rows_per_task

_MAX_FOLDED_INSTANTS = 4096


def gap_sessions(
    df: DataFrame, key: str, time: str, gap: Duration, sums: Mapping[str, Column]
) -> DataFrame:
    """Return one row per session with ``key``, ``session_start``, ``session_end`` and the totals of ``sums``.

    Inactivity longer than ``gap`` starts a new session. That cannot happen within a time bucket of width ``gap``, so
    rows are pre-aggregated per bucket. The per-key sort is then bounded by the time span, even for a hot key.
    """
    buckets_df = df.groupBy(key, window_index(time, gap).alias("_bucket")).agg(
        F.min(time).alias("_first"),
        F.max(time).alias("_last"),
        *(F.sum(v).alias(name) for name, v in sums.items()),
    )
    window = Window.partitionBy(key).orderBy("_bucket")
    is_new_session = col("_first") > add_duration(lag("_last").over(window), gap)
    return (
        buckets_df.withColumn("_after_pause", is_new_session)
        .withColumn("_session", count_if("_after_pause").over(window))
        .groupBy(key, "_session")
        .agg(*_session_aggregates("_first", "_last", sums))
        .drop("_session")
    )


def capped_sessions(
    df: DataFrame, key: str, time: str, length: Duration, sums: Mapping[str, Column]
) -> DataFrame:
    """Return one row per session, starting a new session at the first row ``length`` or more after the last start.

    The output columns match :func:`gap_sessions`, and ``key`` must not be null. Each session start depends on all
    earlier ones. Keys with few distinct timestamps are therefore folded as one small array, while hot keys are
    resolved with iterative joins so that no single task receives all their rows.
    """
    timestamp_totals = Stored(
        df.groupBy(key, col(time).alias("_time")).agg(
            *(F.sum(v).alias(name) for name, v in sums.items())
        )
    )
    threshold = min(_MAX_FOLDED_INSTANTS, rows_per_task(df.sparkSession))
    hot_keys = Stored(
        timestamp_totals.df.groupBy(key)
        .agg(count("*").alias("_instants"))
        .filter(col("_instants") > threshold)
    )
    if hot_keys.rows:
        flagged_df = lookup_join(timestamp_totals.df, hot_keys, [key])
        is_hot = col("_instants").isNotNull()
        non_hot_df, hot_df = (
            flagged_df.filter(condition).drop("_instants")
            for condition in (~is_hot, is_hot)
        )
        sessionized_df = _assign_session_starts_by_fold(
            non_hot_df, key, length
        ).unionByName(_assign_session_starts_by_pointer_jumping(hot_df, key, length))
    else:
        sessionized_df = _assign_session_starts_by_fold(
            timestamp_totals.df, key, length
        )
    return (
        sessionized_df.groupBy(key, "_opened")
        .agg(*_session_aggregates("_time", "_time", sums))
        .drop("_opened")
    )


def _session_aggregates(
    start_column: str, end_column: str, sums: Mapping[str, Column]
) -> list[Column]:
    bounds = [
        F.min(start_column).alias("session_start"),
        F.max(end_column).alias("session_end"),
    ]
    return [*bounds, *(F.sum(name).alias(name) for name in sums)]


def _assign_session_starts_by_fold(
    df: DataFrame, key: str, length: Duration
) -> DataFrame:
    """Add each row's session start as ``_opened`` by folding over each key's sorted timestamps."""

    def append_if_new_session(starts: Column, time: Column) -> Column:
        return when(
            time >= add_duration(element_at(starts, -1), length),
            array_append(starts, time),
        ).otherwise(starts)

    def with_session_start(row: Column) -> Column:
        return row.withField(
            "_opened",
            array_max(F.filter("_openings", lambda start: start <= row["_time"])),
        )

    sorted_rows = sort_array(
        collect_list(struct("_time", *df.drop(key, "_time").columns))
    )
    timestamps = col("_rows._time")
    return (
        df.repartition(key)
        .groupBy(key)
        .agg(sorted_rows.alias("_rows"))
        .withColumn(
            "_openings",
            aggregate(timestamps, F.slice(timestamps, 1, 1), append_if_new_session),
        )
        .select(key, inline(transform("_rows", with_session_start)))
    )


def _assign_session_starts_by_pointer_jumping(
    df: DataFrame, key: str, length: Duration
) -> DataFrame:
    """Add ``_opened`` by following pointers between session starts, doubling the jump distance each iteration."""
    timestamps_df = df.select(key, "_time")
    pointers = _find_next_session_starts(timestamps_df, key, length)
    session_starts = Stored(
        timestamps_df.groupBy(key).agg(F.min("_time").alias("_time"))
    )
    while pointers.rows:
        new_starts_df = lookup_join(
            pointers.df, session_starts, [key, "_time"], "inner"
        ).select(key, col("_next").alias("_time"))
        one_hop_df = pointers.df.select(
            key, col("_time").alias("_origin"), col("_next").alias("_time")
        )
        two_hop_df = lookup_join(one_hop_df, pointers, [key, "_time"], "inner")
        previous_tables = session_starts, pointers
        session_starts = Stored(session_starts.df.unionByName(new_starts_df))
        pointers = Stored(
            two_hop_df.select(key, col("_origin").alias("_time"), "_next")
        )
        for table in previous_tables:
            table.release()

    # Session starts are at least one bucket apart, so a row's session starts in its own bucket or the previous one.
    bucket = window_index("_time", length)
    candidate_starts_df = (
        session_starts.df.select(
            key, "_time", explode(array(bucket, bucket + 1)).alias("_bucket")
        )
        .groupBy(key, "_bucket")
        .agg(F.min("_time").alias("_earlier"), F.max("_time").alias("_later"))
    )
    session_start = when(col("_later") <= col("_time"), col("_later")).otherwise(
        col("_earlier")
    )
    joined_df = lookup_join(
        df.withColumn("_bucket", bucket), Stored(candidate_starts_df), [key, "_bucket"]
    )
    return joined_df.select(*df.columns, session_start.alias("_opened"))


def _find_next_session_starts(
    timestamps_df: DataFrame, key: str, length: Duration
) -> Stored:
    """For each timestamp, find ``_next``: the next session start, assuming a session starts at that timestamp."""
    markers = array(
        struct(
            (-unix_micros("_time")).alias("_backwards"), lit(False).alias("_is_end")
        ),
        struct(
            (-unix_micros(add_duration("_time", length))).alias("_backwards"),
            lit(True).alias("_is_end"),
        ),
    )
    next_start = last_before(when(~col("_is_end"), col("_time")))
    running_df = with_running_columns(
        timestamps_df.select("*", inline(markers)),
        [key],
        ["_backwards", "_is_end"],
        _next=next_start,
    )
    return Stored(
        running_df.filter(col("_is_end") & col("_next").isNotNull()).select(
            key, "_time", "_next"
        )
    )
