"""Temporal joins: window joins and co-groups, interval joins and as-of joins."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    inline,
    lit,
    repeat,
    sort_array,
    struct,
    transform,
    unix_micros,
    when,
    xxhash64,
)

from tidegate.functions.durations import Duration, format_interval, to_micros
from tidegate.functions.times import floor_div, add_duration, window_index, window_start
from tidegate.operators.running import last_before, with_running_columns
from tidegate.operators.windows import window_bounds, window_key
from tidegate.plans.skew import lookup_join, skew_join


@dataclass(frozen=True)
class CoGroupInput:
    """One side of a co-group: its ``rows`` and the expressions for their ``keys`` and ``time``.

    ``values`` are the columns to retain. A stream with no watermark on its time column needs a watermark ``delay``.
    """

    rows: DataFrame
    keys: Sequence[Column | str]
    values: Sequence[Column | str] = ()
    time: Column | str = "arrival_time"
    delay: Duration | None = None

    def packed(self, key_names: Sequence[str], side: str) -> DataFrame:
        """Select the keys as ``key_names``, the timestamp as ``_time`` and the values as a struct named by ``side``."""
        value_struct = struct(*self.values or [lit(True).alias("present")])
        packed_df = self.rows.select(*self.keys, self.time, value_struct).toDF(
            *key_names, "_time", side
        )
        return (
            packed_df
            if self.delay is None
            else packed_df.withWatermark("_time", format_interval(self.delay))
        )


def cogroup_value_counts(
    left: CoGroupInput, right: CoGroupInput, size: Duration
) -> DataFrame:
    """Count each distinct ``left`` or ``right`` value per key and window, in long format with counts in ``copies``.

    Key names come from the left input. Groups are never collected, so this scales to groups of any size.
    """
    keys, counts_df = _count_side_values(left, right, size)
    return counts_df.select(
        *keys, *window_bounds(counts_df, size), "left", "right", "copies"
    )


def cogroup_windows(
    left: CoGroupInput, right: CoGroupInput, size: Duration
) -> DataFrame:
    """Co-group both inputs into one row per key and window; either side may be empty.

    ``left`` and ``right`` are sorted arrays of (``row``, ``copies``), where ``row`` holds that side's values.
    Duplicates are counted before collection, so a hot group's size depends only on its distinct rows. Supports batch
    DataFrames and watermarked streams.
    """

    def collect_side(side: str) -> Column:
        entry = when(col(side).isNotNull(), struct(col(side).alias("row"), "copies"))
        return sort_array(collect_list(entry)).alias(side)

    keys, counts_df = _count_side_values(left, right, size)
    if not counts_df.isStreaming:
        # The rows are already distinct, so partial aggregation before the shuffle would only increase its cost.
        counts_df = counts_df.repartition(*keys, "window")
    grouped_df = counts_df.groupBy(*keys, "window").agg(
        collect_side("left"), collect_side("right")
    )
    return grouped_df.select(*keys, *window_bounds(counts_df, size), "left", "right")


def _count_side_values(
    left: CoGroupInput, right: CoGroupInput, size: Duration
) -> tuple[list[str], DataFrame]:
    keys = left.rows.select(*left.keys).columns
    union_df = left.packed(keys, "left").unionByName(
        right.packed(keys, "right"), allowMissingColumns=True
    )
    timestamped_df = (
        union_df if union_df.isStreaming else union_df.dropna(subset="_time")
    )
    grouped = timestamped_df.groupBy(
        *keys, window_key(union_df, "_time", size), "left", "right"
    )
    return keys, grouped.agg(F.count("*").alias("copies"))


def side_size(side: str) -> Column:
    """Count the rows on one side of a :func:`cogroup_windows` result, including duplicates."""
    return aggregate(
        col(side)["copies"], lit(0).cast("long"), lambda acc, count: acc + count
    )


def format_side(side: str, fields: Sequence[str], separator: str) -> Column:
    """Format one side of a :func:`cogroup_windows` result, joining fields with commas and rows with ``separator``."""

    def format_entry(entry: Column) -> Column:
        row_text = concat_ws(",", *(entry["row"][name] for name in fields))
        return concat(
            repeat(concat(row_text, lit(separator)), (entry["copies"] - 1).cast("int")),
            row_text,
        )

    return concat_ws(separator, transform(side, format_entry))


def window_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    size: Duration,
    how: str = "inner",
    time: str = "arrival_time",
) -> DataFrame:
    """Join on ``keys`` and tumbling window. ``window_start`` replaces the ``time`` column in the output."""
    left, right = (
        df.withColumn("window_start", window_start(time, size)).drop(time)
        for df in (left, right)
    )
    return skew_join(left, right, [*keys, "window_start"], how)


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    within: Duration,
    time: str = "arrival_time",
) -> DataFrame:
    """Join rows with equal keys whose timestamps are at most ``within`` apart.

    The right timestamp is renamed to ``right_time``. Timestamps are bucketed by the full interval width, and each
    right row is replicated to the buckets its interval overlaps (at most two). This limits comparisons to rows that
    are close in time instead of all rows with the same key.
    """
    tolerance_micros = to_micros(within)
    bucket_width = 2 * tolerance_micros + 1
    left_time = unix_micros(time)
    right_time = unix_micros("right_time")
    candidate_buckets = array_distinct(
        array(
            floor_div(right_time - tolerance_micros, bucket_width),
            floor_div(right_time + tolerance_micros, bucket_width),
        )
    )
    left = left.withColumn("_bucket", floor_div(left_time, bucket_width))
    right = right.withColumnRenamed(time, "right_time").withColumn(
        "_bucket", explode(candidate_buckets)
    )
    return (
        skew_join(left, right, [*keys, "_bucket"])
        .filter(F.abs(left_time - right_time) <= tolerance_micros)
        .drop("_bucket")
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tiebreaker_col: str,
    time: str = "arrival_time",
) -> DataFrame:
    """Join each left row to its key's latest right row at or before its timestamp, with nulls if there is no match.

    Ties between right rows are broken by the highest value of the integer column ``tiebreaker_col``. Both sides are
    unioned into one timeline per key, which avoids a many-to-many join.
    """
    right_cols = right.drop(*keys, time).columns
    tagged_right_df = right.select(
        *keys,
        time,
        lit(0).alias("_side"),
        col(tiebreaker_col).alias("_tie"),
        struct(*right_cols).alias("_row"),
    )
    # Left rows with the same timestamp can be in any order; hashing lets a hot timestamp span several range partitions.
    tagged_left_df = left.withColumns(
        {"_side": lit(1), "_tie": xxhash64(*left.columns)}
    )
    timeline_df = tagged_left_df.unionByName(tagged_right_df, allowMissingColumns=True)
    matched_df = with_running_columns(
        timeline_df, keys, [time, "_side", "_tie"], _latest=last_before("_row")
    )
    return matched_df.filter(col("_side") == 1).select(*left.columns, "_latest.*")


def find_unanswered_requests(
    requests: DataFrame,
    responses: DataFrame,
    keys: Sequence[str],
    within: Duration,
    time: str = "arrival_time",
) -> DataFrame:
    """Return requests that have no response with the same keys in the interval ``[time, time + within]``.

    With buckets of width ``within``, only two responses need checking per request: the last in its bucket and the
    first in the next. Responses are pre-aggregated to those two, which avoids a many-to-many join.
    """
    bucket = window_index(time, within)
    null_timestamp = lit(None).cast("timestamp")
    bucket_entries = array(
        struct(
            bucket.alias("_bucket"),
            col(time).alias("own"),
            null_timestamp.alias("following"),
        ),
        struct(
            (bucket - 1).alias("_bucket"),
            null_timestamp.alias("own"),
            col(time).alias("following"),
        ),
    )
    response_bounds_df = (
        responses.select(*keys, inline(bucket_entries))
        .groupBy(*keys, "_bucket")
        .agg(
            F.max("own").alias("_last_own"),
            F.min("following").alias("_first_following"),
        )
    )
    has_response = (col("_last_own") >= col(time)) | (
        col("_first_following") <= add_duration(time, within)
    )
    joined_df = lookup_join(
        requests.withColumn("_bucket", bucket), response_bounds_df, [*keys, "_bucket"]
    )
    return joined_df.filter(~has_response.eqNullSafe(True)).select(*requests.columns)
