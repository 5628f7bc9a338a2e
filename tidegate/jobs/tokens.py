"""Streaming counts of comma-separated tokens per processing-time window."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tidegate.functions.durations import Duration
from tidegate.functions.text import comma_fields
from tidegate.functions.times import window_start
from tidegate.operators.ingest import explode_tokens, mark_all_valid
from tidegate.operators.windows import aggregate_windows, window_labels
from tidegate.sinks.tables import UpsertTable, values_add_up
from tidegate.sources.feeds import TOKEN_LINES, Source
from tidegate.streaming.intake import Ingestor
from tidegate.streaming.publishing import (
    CLOCK_SKEW_TOLERANCE,
    publish_by_processing_time,
)
from tidegate.streaming.runs import Consumer, Run, run_consumers
from tidegate.streaming.settings import pin_durations

TOKEN_WINDOW = "3 minutes"

# Output prefixes for the window bounds: "window start time:" and "window end time:" in Chinese.
START_PREFIX = "窗口开始时间："
END_PREFIX = "窗口结束时间："


def with_token_count(lines: DataFrame) -> DataFrame:
    """Replace ``raw_line`` with its token count, ``tokens``, which avoids exploding to one row per token."""
    return lines.withColumn("tokens", F.size(comma_fields(col("raw_line")))).drop(
        "raw_line"
    )


def sum_tokens_by_window(counted: DataFrame, size: Duration) -> DataFrame:
    """Sum the counts from :func:`with_token_count` into a ``total`` per window, dropping windows with no tokens."""
    totals = aggregate_windows(
        counted, [], size, F.sum("tokens").alias("total"), time="arrival_time"
    )
    return totals.filter(col("total") > 0)


def format_window_totals(totals: DataFrame, size: Duration) -> DataFrame:
    """Format window totals for text output, with labelled start and end times."""
    start, end = window_labels(size, start_prefix=START_PREFIX, end_prefix=END_PREFIX)
    return totals.select(start.alias("start_label"), end.alias("end_label"), "total")


def total_tokens(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    size: Duration = TOKEN_WINDOW,
    clock_slack: Duration = CLOCK_SKEW_TOLERANCE,
    run: Run = Run(),
) -> DataFrame:
    """Compute the total number of tokens received in each window.

    Each result is written once to ``<output>/lines`` as ``(start_label,end_label,total)``.
    """
    counted = with_token_count(
        TOKEN_LINES.read_stream(spark, source, run.files_per_batch, spread=False)
    )
    preaggregate = partial(_preaggregate_batch, size=size)
    return publish_by_processing_time(
        spark,
        output,
        [
            Ingestor(
                counted,
                output,
                "arrival_time",
                ["tokens"],
                combine=preaggregate,
                retention=run.retention,
            )
        ],
        lambda df: sum_tokens_by_window(df, size),
        size=size,
        clock_slack=clock_slack,
        run=run,
        printed=lambda totals: format_window_totals(totals, size),
    )


def _preaggregate_batch(counted: DataFrame, size: Duration) -> DataFrame:
    """Pre-aggregate a micro-batch to one row per window. Row order does not affect the sum, so ``seq`` is null."""
    grouped = counted.groupBy(window_start("arrival_time", size))
    subtotals = grouped.agg(
        F.max("arrival_time").alias("arrival_time"), F.sum("tokens").alias("tokens")
    )
    return mark_all_valid(subtotals.withColumn("seq", lit(None).cast("long")))


def count_tokens(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    size: Duration = TOKEN_WINDOW,
    run: Run = Run(),
) -> DataFrame:
    """Count each token per window. Every micro-batch adds its counts to the table ``<output>/counts``.

    Partial sums can be merged in any order, so windows never need to close and no record is treated as late.
    """
    pin_durations(spark, output, size=size)
    tokens = explode_tokens(
        TOKEN_LINES.read_stream(spark, source, run.files_per_batch)
    ).select("arrival_time", "token")
    counts_table = UpsertTable(
        spark, f"{output}/counts", values_add_up("window_start", "token")
    )

    def upsert_counts(batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = aggregate_windows(batch_df, ["token"], size, time="arrival_time")
        counts_table.write_batch(
            batch_counts.select("window_start", "token", "cnt"), batch_id
        )

    run_consumers(run, Consumer(tokens, output, upsert_counts))
    return run.finish(counts_table)
