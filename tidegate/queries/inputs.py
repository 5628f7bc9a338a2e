"""Batch readers for the feeds stored in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegate.operators.ingest import (
    accepted,
    parse_behaviors,
    parse_named_events,
    parse_shop_actions,
    parse_user_infos,
)
from tidegate.sources.feeds import (
    BEHAVIOR_LINES,
    BEHAVIOR_TOPIC,
    NAMED_EVENT_LINES,
    USER_INFO_LINES,
    Feed,
)


def read_raw_feed(
    spark: SparkSession, data_dir: str, feed: Feed, spread: bool = True
) -> DataFrame:
    """Read all raw rows of a feed. Pass ``spread=False`` to skip repartitioning if they will not be parsed."""
    return feed.read(spark, feed.path(data_dir), spread)


def read_shop_actions(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Read the valid shop actions with their ``event_time`` and the given ``fields``."""
    return accepted(
        parse_shop_actions(read_raw_feed(spark, data_dir, BEHAVIOR_TOPIC), fields)
    )


def read_named_events(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Read the valid named events with their ``event_time`` and the given ``fields``."""
    return accepted(
        parse_named_events(read_raw_feed(spark, data_dir, NAMED_EVENT_LINES), fields)
    )


def read_behaviors_and_infos(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the valid action records and the valid profile records."""
    return (
        accepted(parse_behaviors(read_raw_feed(spark, data_dir, BEHAVIOR_LINES))),
        accepted(parse_user_infos(read_raw_feed(spark, data_dir, USER_INFO_LINES))),
    )
