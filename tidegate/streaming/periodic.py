"""Windowed counts backed by Spark's state store, with a watermark that advances once per micro-batch."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from tidegate.functions.durations import format_interval, to_micros, window_size_micros
from tidegate.functions.times import subtract_duration, add_duration
from tidegate.operators.lateness import WindowRule
from tidegate.operators.windows import aggregate_windows
from tidegate.sinks.tables import UpsertTable, newest_wins
from tidegate.streaming.runs import Consumer, Run, run_consumers
from tidegate.streaming.settings import pin_durations

_YEAR_ONE_TO_EPOCH = datetime(1970, 1, 1) - datetime.min


def upsert_periodic_counts(
    events_df: DataFrame,
    keys: Sequence[str],
    rule: WindowRule,
    output_dir: str,
    run: Run,
) -> DataFrame:
    """Upsert running counts per key and window into ``<output_dir>/counts`` and return that table.

    Spark uses the same watermark to drop late rows and evict window state, so the watermark threshold is the delay
    plus the allowed lateness.
    """
    pin_durations(events_df.sparkSession, output_dir, size=rule.size)
    # Spark's watermark starts at the epoch. Shift forward by whole windows so pre-epoch events are not dropped as late.
    window_micros = window_size_micros(rule.size)
    shift = timedelta(
        microseconds=(to_micros(_YEAR_ONE_TO_EPOCH) // window_micros + 1)
        * window_micros
    )
    shifted_df = events_df.select(
        *keys, add_duration("event_time", shift).alias("event_time")
    )
    watermarked_df = shifted_df.withWatermark(
        "event_time", format_interval(timedelta(microseconds=rule.expires_after))
    )
    bounds = {
        bound: subtract_duration(bound, shift)
        for bound in ("window_start", "window_end")
    }
    updates_df = aggregate_windows(watermarked_df, keys, rule.size).withColumns(bounds)
    counts_table = UpsertTable(
        events_df.sparkSession,
        f"{output_dir}/counts",
        newest_wins(*keys, "window_start"),
    )

    # A replayed batch must be recomputed to rebuild Spark's state; this is safe because the upsert is idempotent.
    run_consumers(
        run,
        Consumer(
            updates_df,
            output_dir,
            lambda batch_df, _: counts_table.write(batch_df),
            "update",
        ),
    )
    return run.finish(counts_table)
