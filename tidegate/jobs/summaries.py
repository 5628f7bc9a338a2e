"""Batch jobs that store fine-grained aggregates and roll them up into coarser windows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import grouping, lit

from tidegate.analytics.sketches import estimate_distinct_users, build_user_sketches
from tidegate.operators.ingest import accepted, parse_named_events, parse_shop_actions
from tidegate.operators.windows import aggregate_windows, roll_up_counts
from tidegate.sinks.tables import SnapshotTable
from tidegate.sources.feeds import BEHAVIOR_TOPIC, NAMED_EVENT_LINES, Source


def roll_up_events(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    minutes: Sequence[int] = (1, 30, 1440),
) -> DataFrame:
    """Write event counts, per name and overall, to ``<output>/minutes_<size>`` for each window size.

    Only the finest level is aggregated from the feed. Each coarser level is rolled up from the previous one.
    """
    _validate_window_sizes(minutes)
    events = accepted(
        parse_named_events(NAMED_EVENT_LINES.read(spark, source), ["name"])
    )
    counts = (
        aggregate_windows(events, ["name"], timedelta(minutes=minutes[0]))
        .groupingSets(
            [["window_start", "name"], ["window_start"]], "window_start", "name"
        )
        .agg((grouping("name") == 1).alias("all_names"), F.sum("cnt").alias("cnt"))
    )
    rollups = []
    for size in minutes:
        if rollups:
            counts = roll_up_counts(
                rollups[-1], ["all_names", "name"], timedelta(minutes=size)
            )
        table = SnapshotTable(spark, f"{output}/minutes_{size}")
        table.write(
            counts.select(
                lit(size).alias("window_minutes"),
                "window_start",
                "all_names",
                "name",
                "cnt",
            )
        )
        rollups.append(table.read())
    return reduce(DataFrame.unionByName, rollups)


def estimate_active_users(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    minutes: Sequence[int] = (30, 1440),
) -> DataFrame:
    """Estimate distinct users for each window size from the finest-grained sketches, saved to ``<output>/sketches``."""
    _validate_window_sizes(minutes)
    actions = accepted(
        parse_shop_actions(BEHAVIOR_TOPIC.read(spark, source), ["user_id"])
    )
    sketch_table = SnapshotTable(spark, f"{output}/sketches")
    sketch_table.write(build_user_sketches(actions, timedelta(minutes=minutes[0])))
    estimates = (
        estimate_distinct_users(sketch_table.read(), timedelta(minutes=size)).select(
            lit(size).alias("window_minutes"), "*"
        )
        for size in minutes
    )
    return reduce(DataFrame.unionByName, estimates)


def _validate_window_sizes(minutes: Sequence[int]) -> None:
    if not minutes or any(coarse % fine for fine, coarse in pairwise(minutes)):
        raise ValueError(
            f"each window size must be a multiple of the one before, got {minutes}"
        )
