"""Tumbling and sliding windows, aligned to the epoch, with an inclusive start and an exclusive end."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    date_format,
    explode,
    lit,
    row_number,
    timestamp_micros,
    unix_micros,
    when,
    window,
    zeroifnull,
)

from tidegate.functions.durations import Duration, format_interval, window_size_micros
from tidegate.functions.times import (
    PLAIN_PATTERN,
    floor_div,
    add_duration,
    window_index,
    window_start,
)
from tidegate.operators.running import sum_before, with_running_columns
from tidegate.session import shuffle_partitions

_WINDOWS_PER_BLOCK = 4096


def window_key(df: DataFrame, time: str, size: Duration) -> Column:
    """Return the ``window`` grouping column. Streaming needs Spark's window struct; batch groups faster by start."""
    return (
        window(time, format_interval(size))
        if df.isStreaming
        else window_start(time, size).alias("window")
    )


def window_bounds(df: DataFrame, size: Duration) -> list[Column]:
    """Return the ``window_start`` and ``window_end`` columns for rows grouped by :func:`window_key`."""
    start = col("window.start" if df.isStreaming else "window")
    return [start.alias("window_start"), add_duration(start, size).alias("window_end")]


def aggregate_windows(
    df: DataFrame,
    keys: Sequence[Column | str],
    size: Duration,
    *aggregates: Column,
    time: str = "event_time",
) -> DataFrame:
    """Aggregate per key and tumbling window of ``time``; by default, count the rows as ``cnt``.

    Without keys there is one row per window. Partial aggregation before the shuffle prevents skew, both in that case
    and for hot keys. Rows with a null ``time`` are skipped. Supports batch and streaming DataFrames.
    """
    input_df = df if df.isStreaming else df.filter(col(time).isNotNull())
    aggregated_df = input_df.groupBy(*keys, window_key(df, time, size)).agg(
        *(aggregates or [count("*").alias("cnt")])
    )
    columns = aggregated_df.columns
    return aggregated_df.select(
        *columns[: len(keys)], *window_bounds(df, size), *columns[len(keys) + 1 :]
    )


def sum_windows(
    df: DataFrame,
    keys: Sequence[Column | str],
    size: Duration,
    weight: str = "weight",
    time: str = "event_time",
) -> DataFrame:
    """Compute the row count (``cnt``) and the sum of finite weights (``total``) per key and window."""
    value = col(weight)
    finite_value = when(F.abs(value.cast("double")) < float("inf"), value)
    return aggregate_windows(
        df,
        keys,
        size,
        count("*").alias("cnt"),
        F.sum(finite_value).alias("total"),
        time=time,
    )


def window_labels(
    size: Duration,
    pattern: str = PLAIN_PATTERN,
    start_prefix: str = "",
    end_prefix: str = "",
) -> list[Column]:
    """Format the bounds of the window at ``window_start`` as string columns ``window_start`` and ``window_end``."""
    return [
        concat(lit(start_prefix), date_format("window_start", pattern)).alias(
            "window_start"
        ),
        concat(
            lit(end_prefix), date_format(add_duration("window_start", size), pattern)
        ).alias("window_end"),
    ]


def roll_up_counts(
    counts_df: DataFrame, keys: Sequence[str], size: Duration
) -> DataFrame:
    """Roll up window counts into windows of ``size``, which must be a multiple of the input window size."""
    return counts_df.groupBy(
        *keys, window_start("window_start", size).alias("window_start")
    ).agg(F.sum("cnt").alias("cnt"))


def count_sliding_windows(
    df: DataFrame, keys: Sequence[str], size: Duration, slide: Duration
) -> DataFrame:
    """Count rows per key in windows of ``size`` that start every ``slide``.

    Rows are pre-aggregated per slide interval, which leaves few rows even for a hot key. The counts are repartitioned
    by key before being exploded into their overlapping windows, so the exploded rows are never shuffled.
    """
    slide_micros = window_size_micros(slide)
    slides_per_window, remainder = divmod(window_size_micros(size), slide_micros)
    if remainder:
        raise ValueError("the window size must be a multiple of the slide")
    starts = [
        timestamp_micros(unix_micros("window_start") - offset * slide_micros)
        for offset in range(slides_per_window)
    ]
    slide_counts_df = aggregate_windows(df, keys, slide)
    return (
        (
            slide_counts_df.repartition(shuffle_partitions(df.sparkSession), *keys)
            if keys
            else slide_counts_df
        )
        .select(*keys, explode(array(*starts)).alias("window_start"), "cnt")
        .groupBy(*keys, "window_start")
        .agg(F.sum("cnt").alias("cnt"))
    )


def top_per_window(counts_df: DataFrame, top_n: int, *order: Column | str) -> DataFrame:
    """Return the ``top_n`` rows per window with their ``rank``. Spark applies the limit per task before the shuffle."""
    rank = row_number().over(Window.partitionBy("window_start").orderBy(*order))
    return counts_df.withColumn("rank", rank).filter(col("rank") <= top_n)


def with_running_total(
    counts_df: DataFrame, keys: Sequence[str], initial_total: int = 0
) -> DataFrame:
    """Add ``running_total``: ``initial_total`` plus the cumulative sum of ``cnt``, ordered by window and then key."""
    totals_df = with_running_columns(
        counts_df, [], ["window_start", *keys], running_total=sum_before("cnt")
    )
    return totals_df.withColumn(
        "running_total", col("running_total") + col("cnt") + initial_total
    )


def with_trailing_sum(
    counts_df: DataFrame, size: Duration, num_windows: int
) -> DataFrame:
    """Add ``trailing``, the sum of ``cnt`` over the preceding ``num_windows`` windows; missing windows count as zero.

    Windows are partitioned into blocks, with each block's tail replicated to the next, so no task reads all of them.
    """
    block_size = max(_WINDOWS_PER_BLOCK, num_windows)
    index = col("_index")
    primary_block = floor_div(index, block_size)
    blocks = array_distinct(
        array(primary_block, floor_div(index + num_windows, block_size))
    )
    frame = (
        Window.partitionBy("_block").orderBy("_index").rangeBetween(-num_windows, -1)
    )
    return (
        counts_df.withColumn("_index", window_index("window_start", size))
        .withColumn("_block", explode(blocks))
        .withColumn("trailing", zeroifnull(F.sum("cnt").over(frame)))
        .filter(col("_block") == primary_block)
        .drop("_index", "_block")
    )
