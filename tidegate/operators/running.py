"""Running aggregates and lag/lead values that avoid sorting a whole table or a hot key in one task.

``Window.partitionBy(keys).orderBy(order)`` sends all rows of a key to one task. This module instead splits a hot key
into contiguous ranges and evaluates the window within each range. Values carried over from other ranges, such as the
sum of all preceding rows, come from a second window over one summary row per range.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    isnotnull,
    last,
    lead,
    least,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from tidegate.plans.ranges import RANGE_COLUMN, RangePartitioner
from tidegate.plans.scratch import SizedTable, ensure_sized
from tidegate.plans.skew import null_safe_left_join

# An unpartitioned window runs on one core, so use it only where range partitioning would cost more than it saves.
_MAX_SINGLE_PARTITION_ROWS = 4096


@dataclass(frozen=True)
class RunningFunction:
    """A window function that can be computed per range and then merged.

    ``scan`` evaluates it over a window, ``summarise`` aggregates a range's values and sort keys into the partial result
    that other ranges need, and ``combine`` merges a row's within-range result with the value carried over from them.
    """

    value: Column | str
    scan: Callable[[Column | str, WindowSpec], Column]
    summarise: Callable[[Column | str, Column], Column]
    combine: Callable[[Column, Column], Column]


RunningColumns = Mapping[str, RunningFunction]


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def max_before(value: Column | str) -> RunningFunction:
    """Compute the maximum over the preceding rows; null if there are none."""
    return RunningFunction(
        value,
        lambda v, window: F.max(v).over(_preceding_rows_frame(window)),
        lambda v, _: F.max(v),
        greatest,
    )


def min_before(value: Column | str) -> RunningFunction:
    """Compute the minimum over the preceding rows; null if there are none."""
    return RunningFunction(
        value,
        lambda v, window: F.min(v).over(_preceding_rows_frame(window)),
        lambda v, _: F.min(v),
        least,
    )


def sum_before(value: Column | str) -> RunningFunction:
    """Compute the sum over the preceding rows; zero if there are none."""
    return RunningFunction(
        value,
        lambda v, window: zeroifnull(F.sum(v).over(_preceding_rows_frame(window))),
        lambda v, _: F.sum(v),
        lambda local_sum, offset: local_sum + zeroifnull(offset),
    )


def last_before(value: Column | str) -> RunningFunction:
    """Get the last non-null value among the preceding rows."""
    return RunningFunction(
        value,
        lambda v, window: last(v, ignorenulls=True).over(_preceding_rows_frame(window)),
        lambda v, sort_key: max_by(v, when(isnotnull(v), sort_key)),
        coalesce,
    )


def next_value(value: Column | str) -> RunningFunction:
    """Get the next row's value; null for the last row. Input values must not be null."""
    return RunningFunction(
        value, lambda v, window: lead(v).over(window), min_by, coalesce
    )


def with_running_columns(
    table: DataFrame | SizedTable,
    keys: Sequence[str],
    order: Sequence[str],
    **columns: RunningFunction,
) -> DataFrame:
    """Add running ``columns``, partitioned by ``keys`` (global if empty) and sorted ascending by ``order``.

    For example, ``with_running_columns(taps, ["card"], ["time"], spent=sum_before("fare"))``. An unsized input is
    materialized first because it is read more than once.
    """
    table = ensure_sized(table)
    is_small = table.fits_one_task and (
        bool(keys) or table.rows <= _MAX_SINGLE_PARTITION_ROWS
    )
    if (
        not is_small
        and (partitioner := RangePartitioner(table, keys, order)).divides_any_key
    ):
        return _compute_by_range(table.df, partitioner, keys, order, columns)
    return _compute_over_window(table.df, keys, order, columns)


def _compute_over_window(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: RunningColumns
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumns(
        {name: func.scan(func.value, window) for name, func in columns.items()}
    )


def _compute_by_range(
    df: DataFrame,
    partitioner: RangePartitioner,
    keys: Sequence[str],
    order: Sequence[str],
    columns: RunningColumns,
) -> DataFrame:
    partition_keys = [*keys, RANGE_COLUMN]
    summaries_df = (
        partitioner.numbered(df.filter(partitioner.is_divided()))
        .groupBy(*partition_keys)
        .agg(
            *(
                func.summarise(func.value, struct(*order)).alias(name)
                for name, func in columns.items()
            )
        )
    )
    cross_range_window = Window.partitionBy(*keys).orderBy(RANGE_COLUMN)
    carry_over = struct(
        *(
            func.scan(name, cross_range_window).alias(name)
            for name, func in columns.items()
        )
    )
    within_range_df = _compute_over_window(
        partitioner.numbered(df), partition_keys, order, columns
    )
    # Safe to broadcast: there is one summary row per hot-key range, and the number of ranges is capped.
    joined_df = null_safe_left_join(
        within_range_df,
        broadcast(summaries_df.select(*partition_keys, carry_over.alias("_carried"))),
        partition_keys,
    )
    merged_columns = {
        name: func.combine(col(name), col("_carried")[name])
        for name, func in columns.items()
    }
    return joined_df.withColumns(merged_columns).drop(RANGE_COLUMN, "_carried")
