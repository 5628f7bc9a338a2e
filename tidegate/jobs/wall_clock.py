"""Token volume and cogroup jobs over live text sources, using wall-clock windows.

Records are timestamped on read, ignoring any timestamp they carry. Open windows are held in Spark's state store, and a
heartbeat closes them even while a feed is idle. A job runs until stopped or until its ``finished`` callback is true.

All records in a micro-batch get the same timestamp and so share a window. ``files_per_batch`` spreads a backlog over
many windows, which bounds the size of a user's group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidegate.analytics.profiles import PROFILE_WINDOW, user_groups
from tidegate.functions.durations import Duration
from tidegate.functions.text import format_tuple_line
from tidegate.jobs.profiles import format_cogroups
from tidegate.jobs.tokens import (
    TOKEN_WINDOW,
    format_window_totals,
    sum_tokens_by_window,
    with_token_count,
)
from tidegate.operators.ingest import accepted, parse_behaviors, parse_user_infos
from tidegate.sources.clock import with_processing_time_watermark
from tidegate.sources.feeds import (
    BEHAVIOR_LINES,
    TOKEN_LINES,
    USER_INFO_LINES,
    Feed,
    Source,
)
from tidegate.streaming.runs import Run, run_writers
from tidegate.streaming.settings import pin_durations

StopCondition = Callable[[Sequence[StreamingQuery]], bool]


def total_tokens_live(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    size: Duration = TOKEN_WINDOW,
    trigger_every: Duration = "1 second",
    finished: StopCondition | None = None,
) -> DataFrame:
    """Compute the total number of tokens per wall-clock window, closing windows even while the feed is idle.

    Each total is written once to ``<output>/token_volume`` when its window closes. Returns the output lines.
    """
    run_writers(
        [_create_volume_writer(spark, source, output, size, trigger_every)], finished
    )
    return _read_text_output(spark, output, "token_volume")


def cogroup_users_live(
    spark: SparkSession,
    behaviors: Source,
    infos: Source,
    output: str,
    *,
    size: Duration = PROFILE_WINDOW,
    trigger_every: Duration = "1 second",
    files_per_batch: int | None = None,
    finished: StopCondition | None = None,
) -> DataFrame:
    """Cogroup actions and profile records by user and wall-clock window, closing windows even while a feed is idle.

    Each group is written once to ``<output>/behavior_cogroup`` when its window closes. Invalid records go to
    ``<output>/quarantine`` with their feed name and rejection reason. Returns the output lines.
    """
    run_writers(
        _create_cogroup_writers(
            spark, behaviors, infos, output, size, trigger_every, files_per_batch
        ),
        finished,
    )
    return _read_text_output(spark, output, "behavior_cogroup")


def run_on_wall_clock(
    spark: SparkSession,
    tokens: Source,
    behaviors: Source,
    infos: Source,
    output: str,
    *,
    token_size: Duration = TOKEN_WINDOW,
    cogroup_size: Duration = PROFILE_WINDOW,
    trigger_every: Duration = "1 second",
    files_per_batch: int | None = None,
    finished: StopCondition | None = None,
) -> DataFrame:
    """Run ``total_tokens_live`` and ``cogroup_users_live`` concurrently and return their output, tagged by ``job``."""
    volume_writer = _create_volume_writer(
        spark, tokens, output, token_size, trigger_every, files_per_batch
    )
    cogroup_writers = _create_cogroup_writers(
        spark, behaviors, infos, output, cogroup_size, trigger_every, files_per_batch
    )
    run_writers([volume_writer, *cogroup_writers], finished)
    volumes, cogroups = (
        _read_text_output(spark, output, job).select(lit(job).alias("job"), "line_text")
        for job in ("token_volume", "behavior_cogroup")
    )
    return volumes.unionByName(cogroups)


def _create_volume_writer(
    spark: SparkSession,
    source: Source,
    output: str,
    size: Duration,
    trigger_every: Duration,
    files_per_batch: int | None = None,
) -> DataStreamWriter:
    totals = sum_tokens_by_window(
        with_processing_time_watermark(
            with_token_count(
                _read_with_arrival_time(spark, TOKEN_LINES, source, files_per_batch)
            )
        ),
        size,
    )
    return _create_line_writer(
        format_window_totals(totals, size), output, "token_volume", size, trigger_every
    )


def _create_cogroup_writers(
    spark: SparkSession,
    behaviors: Source,
    infos: Source,
    output: str,
    size: Duration,
    trigger_every: Duration,
    files_per_batch: int | None,
) -> list[DataStreamWriter]:
    parsed_by_feed = {
        BEHAVIOR_LINES.name: parse_behaviors(
            _read_with_arrival_time(spark, BEHAVIOR_LINES, behaviors, files_per_batch)
        ),
        USER_INFO_LINES.name: parse_user_infos(
            _read_with_arrival_time(spark, USER_INFO_LINES, infos, files_per_batch)
        ),
    }
    cogroups = user_groups(
        *(
            with_processing_time_watermark(accepted(df))
            for df in parsed_by_feed.values()
        ),
        size,
    )
    # Heartbeats are grouped under a null user_id. Combining the null check with an aggregate prevents filter pushdown.
    user_record_count = when(
        col("user_id").isNotNull(), col("n_behaviors") + col("n_infos")
    )
    invalid_behaviors, invalid_infos = (
        df.dropna(subset="reason").select(
            lit(feed_name).alias("feed"), "arrival_time", "reason", "raw_text"
        )
        for feed_name, df in parsed_by_feed.items()
    )
    return [
        _create_line_writer(
            format_cogroups(cogroups.filter(user_record_count > 0), size),
            output,
            "behavior_cogroup",
            size,
            trigger_every,
        ),
        _create_file_writer(
            invalid_behaviors.union(invalid_infos), output, "quarantine", trigger_every
        ).format("parquet"),
    ]


def _read_with_arrival_time(
    spark: SparkSession, feed: Feed, source: Source, files_per_batch: int | None
) -> DataFrame:
    return feed.read_stream(spark, source, files_per_batch).select(
        current_timestamp().alias("arrival_time"), "raw_line"
    )


def _create_line_writer(
    df: DataFrame, output: str, name: str, size: Duration, trigger_every: Duration
) -> DataStreamWriter:
    pin_durations(df.sparkSession, f"{output}/checkpoints/{name}", size=size)
    return _create_file_writer(
        df.select(format_tuple_line(*df.columns)), output, name, trigger_every
    ).format("text")


def _create_file_writer(
    df: DataFrame, output: str, name: str, trigger_every: Duration
) -> DataStreamWriter:
    writer = Run(until="stopped", trigger_every=trigger_every).writer(
        df, f"{output}/checkpoints/{name}"
    )
    return writer.option("path", f"{output}/{name}")


def _read_text_output(spark: SparkSession, output: str, name: str) -> DataFrame:
    return spark.read.text(f"{output}/{name}").toDF("line_text")
