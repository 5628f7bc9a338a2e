"""Batch counts of user activity over the stored topic. No watermark applies, so no records are dropped as late."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, to_date, when

from tidegate.analytics.shop import ACTIVITY_WINDOW
from tidegate.functions.durations import Duration
from tidegate.functions.times import add_duration, window_start
from tidegate.operators.ingest import (
    ErrorPolicy,
    accepted,
    parse_shop_actions,
    get_bad_records,
)
from tidegate.plans.scratch import Stored, short_lived_storage
from tidegate.plans.threads import run_concurrently
from tidegate.sinks.tables import PartitionedTable, SnapshotTable, create_empty_df
from tidegate.sources.feeds import BEHAVIOR_TOPIC, Source
from tidegate.streaming.settings import pin_durations


@short_lived_storage()
def backfill_user_activity(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    first_date: date = date.min,
    last_date: date = date.max,
    size: Duration = ACTIVITY_WINDOW,
    on_error: str = "quarantine",
) -> DataFrame:
    """Backfill user activity counts into ``<output>/counts``, partitioned by ``event_date``.

    Run it after an outage or a parser change, since it counts every valid record regardless of lateness. Only the
    partitions from ``first_date`` to ``last_date``, inclusive, are overwritten.
    """
    aggregated_df = _parse_and_count(BEHAVIOR_TOPIC.read(spark, source), size, on_error)
    counts_df = (
        accepted(aggregated_df)
        .filter(
            col("event_date").between(
                _date_literal(first_date), _date_literal(last_date)
            )
        )
        .select(
            "event_date",
            "user_id",
            "window_start",
            add_duration("window_start", size).alias("window_end"),
            "cnt",
        )
    )
    counts_table = PartitionedTable(spark, f"{output}/counts", "event_date")
    quarantine_table = SnapshotTable(spark, f"{output}/quarantine")
    partitions_to_clear = [
        day
        for day in counts_table.partitions()
        if first_date <= date.fromisoformat(day) <= last_date
    ]
    run_concurrently(
        spark,
        lambda: counts_table.write(counts_df, clear=partitions_to_clear),
        lambda: quarantine_table.write(get_bad_records(aggregated_df)),
    )
    return counts_table.read()


@short_lived_storage()
def load_user_activity(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    last_date: date | None = None,
    size: Duration = ACTIVITY_WINDOW,
    on_error: str = "quarantine",
) -> DataFrame:
    """Incrementally merge pending daily loads, up to and including ``last_date``, into ``<output>/counts``.

    This keeps counts complete without reprocessing history. A load contains the records that arrived on one UTC date.
    Loads are never reread, so all data for ``last_date`` (default: yesterday) must have arrived. Each load rewrites
    only the affected ``event_date`` partitions and is recorded in the same commit, so it is applied atomically.
    """
    last_date = last_date or datetime.now(UTC).date() - timedelta(days=1)
    counts_table = PartitionedTable(spark, f"{output}/counts", "event_date")
    applied_loads = counts_table.notes().get("loads", [])
    raw_df = BEHAVIOR_TOPIC.read(spark, source).withColumn(
        "load", to_date("arrival_time")
    )
    aggregated_df = _parse_and_count(
        raw_df.filter(
            _exclude_load_dates(applied_loads)
            & (col("load") <= _date_literal(last_date))
        ),
        size,
        on_error,
        "load",
    )
    pin_durations(spark, output, size=size)
    # Collect one row per pending load date, with the event dates it affects.
    pending_loads = sorted(
        aggregated_df.groupBy("load").agg(collect_set("event_date")).collect()
    )

    quarantine_table = PartitionedTable(spark, f"{output}/quarantine", "load")
    validated_loads = [
        *applied_loads,
        *(load_date.isoformat() for load_date, _ in pending_loads),
    ]
    if validated_loads != quarantine_table.notes().get("loads"):
        quarantine_table.write(
            aggregated_df.dropna(subset="reason").select(
                "load", "seq", "reason", "raw_text"
            ),
            loads=validated_loads,
        )

    new_counts_df = _with_load_metadata(accepted(aggregated_df))
    for load_date, event_dates in pending_loads:
        load_df = new_counts_df.filter(col("first_load") == _date_literal(load_date))
        merged_df = (
            _merge_loads(load_df.unionByName(counts_table.read(event_dates)))
            if counts_table.versions
            else load_df
        )
        applied_loads = [*applied_loads, load_date.isoformat()]
        counts_table.write(merged_df, rebalance=False, loads=applied_loads)
    for table in (counts_table, quarantine_table):
        table.hide_superseded()
    return (
        counts_table.read()
        if counts_table.versions
        else create_empty_df(spark, new_counts_df.schema)
    ).drop("event_date")


def _parse_and_count(
    raw_df: DataFrame, size: Duration, on_error: str, *partition_by: str
) -> DataFrame:
    """Parse the topic once and count actions per user and window, keeping each bad record as a separate row."""
    policy = ErrorPolicy(on_error)
    bad_seq = when(col("reason").isNotNull(), col("seq")).alias("seq")
    group_keys = [
        *partition_by,
        "user_id",
        window_start("event_time", size).alias("window_start"),
    ]
    counts_df = (
        parse_shop_actions(raw_df, ["user_id"])
        .groupBy(*group_keys, bad_seq, "reason", "raw_text")
        .count()
    )
    materialized = Stored(
        counts_df.withColumnRenamed("count", "cnt"), partition_by, **policy.metrics()
    )
    policy.enforce(materialized.metrics)
    return materialized.df.withColumn("event_date", to_date("window_start"))


def _with_load_metadata(counts_df: DataFrame) -> DataFrame:
    """Project per-load counts to the counts table schema, initializing each row's metadata from its own load."""
    load_date = col("load")
    load_count = lit(1).cast("long")
    metadata_columns = (
        load_date.alias("first_load"),
        load_date.alias("last_load"),
        load_count.alias("loads"),
    )
    return counts_df.select(
        "event_date", "user_id", "window_start", "cnt", *metadata_columns
    )


def _merge_loads(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("event_date", "user_id", "window_start").agg(
        F.sum("cnt").alias("cnt"),
        F.min("first_load").alias("first_load"),
        F.max("last_load").alias("last_load"),
        F.sum("loads").alias("loads"),
    )


def _exclude_load_dates(load_dates: list[str]) -> Column:
    """Build a filter excluding arrivals on ``load_dates``, using timestamp ranges for Parquet predicate pushdown."""
    days = {date.fromisoformat(load_date).toordinal() for load_date in load_dates}
    range_starts, range_ends = (
        sorted(day for day in days if day + step not in days) for step in (-1, 1)
    )
    predicate = lit(True)
    for first_day, last_day in zip(range_starts, range_ends):
        start, end = (
            _date_literal(date.fromordinal(day)).cast("timestamp")
            for day in (first_day, last_day + 1)
        )
        predicate &= (col("arrival_time") < start) | (col("arrival_time") >= end)
    return predicate


def _date_literal(day: date) -> Column:
    return lit(day.isoformat()).cast("date")
