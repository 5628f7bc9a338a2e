"""Abandoned cart alerts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidegate.analytics.shop import carts_left_unbought, is_behavior
from tidegate.functions.durations import Duration
from tidegate.operators.ingest import parse_shop_actions
from tidegate.sources.feeds import BEHAVIOR_TOPIC, Source
from tidegate.streaming.intake import Ingestor
from tidegate.streaming.publishing import (
    CLOCK_SKEW_TOLERANCE,
    publish_by_processing_time,
)
from tidegate.streaming.runs import Run


def alert_abandoned_carts(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    wait: Duration = "30 minutes",
    check_every: Duration = "1 minute",
    clock_slack: Duration = CLOCK_SKEW_TOLERANCE,
    on_error: str = "quarantine",
    run: Run = Run(),
) -> DataFrame:
    """Write one alert for each cart action not followed by a purchase within ``wait`` of processing time.

    Pending carts are stored in the job's typed table to survive restarts, and evaluated in windows of ``check_every``.
    """
    fields = ["user_id", "item_id", "behavior"]
    actions_df = parse_shop_actions(
        BEHAVIOR_TOPIC.read_stream(spark, source, run.files_per_batch), fields
    )
    is_cart_or_buy = is_behavior("cart") | is_behavior("buy")
    ingestor = Ingestor(
        actions_df,
        output,
        "arrival_time",
        fields,
        on_error,
        needed=is_cart_or_buy,
        retention=run.retention,
    )
    operator = partial(carts_left_unbought, wait=wait, size=check_every)
    return publish_by_processing_time(
        spark,
        output,
        [ingestor],
        operator,
        size=check_every,
        clock_slack=clock_slack,
        run=run,
        reach=wait,
    ).drop("window_start")
