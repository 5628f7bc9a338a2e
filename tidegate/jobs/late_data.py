"""Jobs that track late and future-dated records instead of silently dropping them."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, zeroifnull

from tidegate.analytics.shop import ACTIVITY_WINDOW
from tidegate.functions.durations import Duration
from tidegate.functions.times import add_duration
from tidegate.jobs.event_counts import WATERMARK_DELAY, EVENT_WINDOW, ALLOWED_LATENESS
from tidegate.operators.ingest import accepted, parse_named_events, parse_shop_actions
from tidegate.operators.lateness import (
    DROPPED,
    STATUSES,
    WindowRule,
    with_lateness_status,
)
from tidegate.operators.windows import aggregate_windows
from tidegate.plans.scratch import Stored
from tidegate.plans.threads import run_concurrently
from tidegate.sinks.tables import (
    SnapshotTable,
    SplitTables,
    Table,
    UpsertTable,
    values_add_up,
)
from tidegate.sources.feeds import BEHAVIOR_TOPIC, NAMED_EVENT_LINES, Source
from tidegate.streaming.intake import Ingestor, run_ingestors
from tidegate.streaming.results import WindowResults
from tidegate.streaming.runs import Run
from tidegate.streaming.settings import pin_durations


def route_late_events(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    size: Duration = EVENT_WINDOW,
    delay: Duration = WATERMARK_DELAY,
    lateness: Duration = ALLOWED_LATENESS,
    on_error: str = "quarantine",
    run: Run = Run(),
) -> DataFrame:
    """Write each named event to ``<output>/on_time``, ``<output>/late`` or ``<output>/dropped``.

    Statuses match those assigned by ``count_names`` with the same settings, so the records it accepts late or
    drops can be inspected and reprocessed.
    """
    pin_durations(spark, output, size=size, delay=delay, lateness=lateness)
    raw_df = NAMED_EVENT_LINES.read_stream(spark, source, run.files_per_batch)
    ingestor = Ingestor(
        parse_named_events(raw_df), output, "event_time", ["name", "behavior"], on_error
    )
    status_tables = SplitTables(spark, output, STATUSES)

    def publish(end_of_input: bool) -> None:
        for progress, events in ingestor.drain(status_tables.last_batch):
            classified_df = with_lateness_status(
                events, WindowRule(size, delay, lateness), progress.clock_before
            )
            status_tables.write(classified_df, col("status"), batch=progress.batch)

    run_ingestors(run, [ingestor], publish)
    routed_df = reduce(
        DataFrame.unionByName, (status_tables[status].read() for status in STATUSES)
    )
    return routed_df.select(
        "seq", "name", "behavior", "event_time", "window_start", "status"
    )


def count_events_guarded(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    size: Duration = EVENT_WINDOW,
    delay: Duration = WATERMARK_DELAY,
    tolerance: Duration = "10 seconds",
    on_error: str = "quarantine",
    run: Run = Run(),
) -> DataFrame:
    """Count events per window while preventing future-dated records from closing windows early.

    A record whose event time exceeds its arrival time by more than ``tolerance`` does not advance the watermark and goes
    to ``<output>/ahead``. ``<output>/counts`` holds per-window counts of accepted, dropped and future-dated records.
    """
    pin_durations(spark, output, size=size, delay=delay, tolerance=tolerance)
    is_future_dated = col("event_time") > add_duration("arrival_time", tolerance)
    raw_df = NAMED_EVENT_LINES.read_stream(spark, source, run.files_per_batch)
    columns = ["arrival_time", "name", "behavior"]
    ingestor = Ingestor(
        parse_named_events(raw_df),
        output,
        "event_time",
        columns,
        on_error,
        trusted=~is_future_dated,
    )
    future_dated_table = Table(spark, f"{output}/ahead")
    counts_table = UpsertTable(spark, f"{output}/counts", values_add_up("window_start"))
    is_dropped = col("status") == DROPPED
    count_conditions = {
        "cnt": ~is_future_dated & ~is_dropped,
        "dropped": ~is_future_dated & is_dropped,
        "ahead": is_future_dated,
    }

    def publish(end_of_input: bool) -> None:
        for progress, events in ingestor.drain(
            min(counts_table.last_batch, future_dated_table.last_batch)
        ):
            classified_df = with_lateness_status(
                events,
                WindowRule(size, delay),
                progress.clock_before,
                trusted=~is_future_dated,
            )
            count_exprs = (
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
            run_concurrently(
                spark,
                partial(
                    counts_table.write_batch,
                    classified_df.groupBy("window_start").agg(*count_exprs),
                    progress.batch,
                ),
                partial(
                    future_dated_table.write_batch,
                    events.df.filter(is_future_dated),
                    progress.batch,
                ),
            )

    run_ingestors(run, [ingestor], publish)
    return run.finish(counts_table)


def reconcile_user_activity(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    size: Duration = ACTIVITY_WINDOW,
) -> DataFrame:
    """Correct undercounts caused by dropped late records in the ``output`` of a stopped user activity job.

    Recounts the stored topic. Each changed count is retracted and reissued in the ``corrections`` of the job's results,
    and ``<output>/counts`` is overwritten with the full corrected table. Returns the rows that differ from what the job
    originally published, so reruns are idempotent: they produce the same report and the same tables.
    """
    results = WindowResults(spark, f"{output}/results")
    published_df = results.read_published().select(
        "user_id", col("window_start").alias("event_time"), "cnt"
    )
    pin_durations(spark, output, size=size)
    actions_df = accepted(
        parse_shop_actions(BEHAVIOR_TOPIC.read(spark, source), ["user_id"])
    )
    to_recount_df = actions_df.filter(results.published().holds("event_time")).select(
        "user_id", "event_time"
    )
    count_exprs = zeroifnull(F.sum("cnt")).alias("live_cnt"), count_if(
        col("cnt").isNull()
    ).alias("full_cnt")
    comparison_df = aggregate_windows(
        to_recount_df.unionByName(published_df, allowMissingColumns=True),
        ["user_id"],
        size,
        *count_exprs,
    )
    dropped_count = (col("full_cnt") - col("live_cnt")).alias("dropped_cnt")
    key_columns = ["user_id", "window_start"]
    comparison_df = Stored(comparison_df).df
    results.amend(
        comparison_df.select(
            *key_columns, greatest("live_cnt", "full_cnt").alias("cnt")
        )
    )
    SnapshotTable(spark, f"{output}/counts").write(results.read())
    return comparison_df.filter(dropped_count > 0).select(
        *key_columns, "live_cnt", dropped_count, "full_cnt"
    )
