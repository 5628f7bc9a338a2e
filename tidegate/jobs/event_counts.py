"""Streaming counts over event-time windows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit

from tidegate.analytics.shop import ACTIVITY_WINDOW, category_counts, day_to_date_users
from tidegate.functions.durations import Duration, to_micros, window_size_micros
from tidegate.functions.times import LONG_PATTERN
from tidegate.operators.callbacks import Aggregate, ColumnAggregate, fold_windows
from tidegate.operators.ingest import (
    SHOP_ACTION,
    accepted,
    parse_named_events,
    parse_shop_actions,
)
from tidegate.operators.lateness import WindowRule, with_assigned_window
from tidegate.operators.windows import window_labels, with_running_total
from tidegate.plans.threads import run_concurrently
from tidegate.sinks.tables import UpsertTable, newest_wins
from tidegate.sinks.text import TextLog
from tidegate.sources.feeds import BEHAVIOR_TOPIC, NAMED_EVENT_LINES, Source
from tidegate.streaming.closing import WindowClosePolicy
from tidegate.streaming.firings import FiringLog
from tidegate.streaming.intake import DeduplicatingIngestor, Ingestor, run_ingestors
from tidegate.streaming.periodic import upsert_periodic_counts
from tidegate.streaming.publishing import publish_by_event_time, publish_windows
from tidegate.streaming.results import ClosedWindows
from tidegate.streaming.runs import Run
from tidegate.streaming.settings import pin_durations

WATERMARK_DELAY = "10 seconds"
EVENT_WINDOW = "1 minute"
ALLOWED_LATENESS = "15 seconds"


def _make_window_counter(*keys: str) -> Callable[[DataFrame], DataFrame]:
    return lambda df: df.groupBy(*keys, "window_start").agg(count("*").alias("cnt"))


def count_user_activity(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    size: Duration = ACTIVITY_WINDOW,
    delay: Duration = WATERMARK_DELAY,
    on_error: str = "quarantine",
    run: Run = Run(),
) -> DataFrame:
    """Count each user's shop actions per window, dropping records that arrive after their window closes.

    Gives downstream systems final results on which users are active. A window closes once the feed's event time
    is ``delay`` past its end. Use ``reconcile_user_activity`` to add records that arrived after that.

    Each result is stored in ``<output>/results`` and written once to ``<output>/lines`` as
    ``(user_id,window_start,window_end,cnt)``. Bad records go to ``<output>/quarantine``.
    """
    raw_df = BEHAVIOR_TOPIC.read_stream(spark, source, run.files_per_batch)
    ingestor = Ingestor(
        parse_shop_actions(raw_df, ["user_id"]),
        output,
        "event_time",
        ["user_id"],
        on_error,
    )

    def format_output(counts_df: DataFrame) -> DataFrame:
        return counts_df.select("user_id", *window_labels(size), "cnt")

    count_by_user = _make_window_counter("user_id")
    return publish_by_event_time(
        spark,
        output,
        ingestor,
        count_by_user,
        size=size,
        delay=delay,
        run=run,
        printed=format_output,
    )


def count_all_events(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    size: Duration = EVENT_WINDOW,
    delay: Duration = WATERMARK_DELAY,
    on_error: str = "quarantine",
    run: Run = Run(),
) -> DataFrame:
    """Count all named events per window, with no grouping key, dropping records that arrive after their window closes.

    Each result is written once to ``<output>/lines`` as ``(window_start,window_end,cnt)``.
    """
    raw_df = NAMED_EVENT_LINES.read_stream(spark, source, run.files_per_batch)
    ingestor = Ingestor(
        parse_named_events(raw_df, []), output, "event_time", [], on_error
    )

    def format_output(counts_df: DataFrame) -> DataFrame:
        return counts_df.select(*window_labels(size), "cnt")

    return publish_by_event_time(
        spark,
        output,
        ingestor,
        _make_window_counter(),
        size=size,
        delay=delay,
        run=run,
        printed=format_output,
    )


def process_event_windows(
    spark: SparkSession,
    source: Source,
    output: str,
    operator: Callable[[DataFrame], DataFrame],
    *,
    size: Duration = EVENT_WINDOW,
    delay: Duration = WATERMARK_DELAY,
    on_error: str = "quarantine",
    run: Run = Run(),
) -> DataFrame:
    """Apply a custom ``operator`` to the named events of each closed window and write to ``<output>/results``.

    The operator receives a DataFrame of complete windows. It must process each independently and return rows with a
    ``window_start`` column. ``aggregate_windows``, ``fold_windows`` and ``apply_windows`` all meet this contract.
    """
    raw_df = NAMED_EVENT_LINES.read_stream(spark, source, run.files_per_batch)
    ingestor = Ingestor(
        parse_named_events(raw_df), output, "event_time", ["name", "behavior"], on_error
    )
    return publish_by_event_time(
        spark, output, ingestor, operator, size=size, delay=delay, run=run
    )


def aggregate_user_activity(
    spark: SparkSession,
    source: Source,
    output: str,
    aggregate: Aggregate | ColumnAggregate,
    schema: str,
    *,
    fields: Sequence[str] = SHOP_ACTION.fields,
    size: Duration = ACTIVITY_WINDOW,
    delay: Duration = WATERMARK_DELAY,
    on_error: str = "quarantine",
    run: Run = Run(),
) -> DataFrame:
    """Apply a custom ``aggregate`` to each user's shop actions per window, dropping late records for closed windows.

    The aggregate receives each record's ``seq``, ``event_time`` and ``fields``; record order is not guaranteed. Each
    final result is written once to ``<output>/results``, preceded by ``user_id`` and ``window_start`` columns. Records
    in open windows are stored in the job's typed table, so they survive a restart.
    """
    fields = list(dict.fromkeys(["user_id", *fields]))
    raw_df = BEHAVIOR_TOPIC.read_stream(spark, source, run.files_per_batch)
    ingestor = Ingestor(
        parse_shop_actions(raw_df, fields), output, "event_time", fields, on_error
    )

    def aggregate_by_user(df: DataFrame) -> DataFrame:
        return fold_windows(df, ["user_id"], size, aggregate, schema)

    return publish_by_event_time(
        spark, output, ingestor, aggregate_by_user, size=size, delay=delay, run=run
    )


def count_users_today(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    size: Duration = ACTIVITY_WINDOW,
    delay: Duration = WATERMARK_DELAY,
    on_error: str = "quarantine",
    run: Run = Run(),
) -> DataFrame:
    """Publish day-to-date counts of actions, distinct users and distinct buyers at the end of every window.

    Dashboards need these because per-window distinct counts are not additive. The counts reset at midnight UTC.
    Each row is appended to ``<output>/results`` once event time is ``delay`` past its window; later records are dropped.
    The job retains one day of typed records, so a restart never double-counts a user.
    """
    if to_micros("1 day") % window_size_micros(size):
        raise ValueError(
            f"a day must be a whole number of windows, got windows of {size}"
        )
    fields = ["user_id", "behavior"]
    raw_df = BEHAVIOR_TOPIC.read_stream(spark, source, run.files_per_batch)
    ingestor = Ingestor(
        parse_shop_actions(raw_df, fields), output, "event_time", fields, on_error
    )
    return publish_by_event_time(
        spark,
        output,
        ingestor,
        day_to_date_users,
        size=size,
        delay=delay,
        run=run,
        history="1 day",
    )


def count_names(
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
    """Count events per name and window, correcting published counts for records within the allowed lateness.

    Each count and its corrections are written to ``<output>/lines`` as ``(window_start,window_end,name,cnt)``.
    The table ``<output>/counts`` holds the latest count for each name and window.
    """
    pin_durations(spark, output, size=size, delay=delay, lateness=lateness)
    raw_df = NAMED_EVENT_LINES.read_stream(spark, source, run.files_per_batch)
    ingestor = Ingestor(
        parse_named_events(raw_df, ["name"]), output, "event_time", ["name"], on_error
    )
    firing_log = FiringLog(spark, f"{output}/firings")
    text_log = TextLog(spark, f"{output}/lines", echo=run.echo)
    counts_table = UpsertTable(
        spark, f"{output}/counts", newest_wins("name", "window_start")
    )

    def format_output(counts_df: DataFrame) -> DataFrame:
        return counts_df.select(*window_labels(size), "name", "cnt")

    def get_latest_counts(firings_df: DataFrame) -> DataFrame:
        return firings_df.groupBy("name", "window_start").agg(F.max("cnt").alias("cnt"))

    def publish(end_of_input: bool) -> None:
        firing_log.advance(
            ingestor, WindowRule(size, delay, lateness), ["name"], end_of_input
        )
        run_concurrently(
            spark,
            lambda: text_log.follow(firing_log, format_output),
            lambda: counts_table.follow(firing_log, get_latest_counts),
        )

    run_ingestors(run, [ingestor], publish)
    return format_output(run.finish(counts_table))


def count_names_cumulatively(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    size: Duration = EVENT_WINDOW,
    delay: Duration = WATERMARK_DELAY,
    on_error: str = "quarantine",
    run: Run = Run(),
) -> DataFrame:
    """Publish a running event count for each name and window, using monotonic event time.

    Each record is assigned the maximum event time seen so far, so none is late, and ``cnt`` accumulates across names
    and windows. Each result is written once to ``<output>/lines``, with long-form bounds and the name in parentheses.
    """
    raw_df = NAMED_EVENT_LINES.read_stream(spark, source, run.files_per_batch)
    ingestor = Ingestor(
        parse_named_events(raw_df, ["name"]), output, "event_time", ["name"], on_error
    )

    def compute_running_totals(closed_windows: ClosedWindows) -> DataFrame:
        counts_df = _make_window_counter("name")(
            with_assigned_window(*closed_windows.rows, size)
        )
        totals_df = with_running_total(
            counts_df, ["name"], closed_windows.records_before
        )
        return totals_df.select(
            "window_start", "name", col("running_total").alias("cnt")
        )

    def format_output(totals_df: DataFrame) -> DataFrame:
        name = concat(lit("("), coalesce("name", lit("null")), lit(")"))
        return totals_df.select(
            *window_labels(size, LONG_PATTERN), name.alias("name"), "cnt"
        )

    return publish_windows(
        spark,
        output,
        [ingestor],
        WindowClosePolicy(size, delay),
        compute_running_totals,
        run,
        format_output,
    )


def count_distinct_deliveries(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    size: Duration = ACTIVITY_WINDOW,
    delay: Duration = WATERMARK_DELAY,
    on_error: str = "quarantine",
    run: Run = Run(),
) -> DataFrame:
    """Count each user's shop actions per window, deduplicating redelivered messages.

    At-least-once delivery would otherwise inflate the counts after every broker reconnect. Offsets already seen are
    stored in ``<output>/seen``, and the counts go to ``<output>/results``.
    """
    raw_df = BEHAVIOR_TOPIC.read_stream(spark, source, run.files_per_batch)
    ingestor = DeduplicatingIngestor(
        parse_shop_actions(raw_df, ["user_id"]),
        output,
        "event_time",
        ["user_id"],
        on_error,
    )
    return publish_by_event_time(
        spark,
        output,
        ingestor,
        _make_window_counter("user_id"),
        size=size,
        delay=delay,
        run=run,
    )


def count_category_behaviors(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    size: Duration = ACTIVITY_WINDOW,
    delay: Duration = WATERMARK_DELAY,
    on_error: str = "quarantine",
    run: Run = Run(),
) -> DataFrame:
    """Count views, favourites, carts, purchases and active users per category and window, for a dashboard.

    Each window is appended to ``<output>/results`` once event time is ``delay`` past its end; later records are dropped.
    """
    fields = ["user_id", "category_id", "behavior"]
    raw_df = BEHAVIOR_TOPIC.read_stream(spark, source, run.files_per_batch)
    ingestor = Ingestor(
        parse_shop_actions(raw_df, fields), output, "event_time", fields, on_error
    )
    return publish_by_event_time(
        spark, output, ingestor, category_counts, size=size, delay=delay, run=run
    )


def count_user_activity_periodically(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    size: Duration = ACTIVITY_WINDOW,
    delay: Duration = WATERMARK_DELAY,
    run: Run = Run(),
) -> DataFrame:
    """Count each user's shop actions per window using Spark's built-in watermark, which advances once per micro-batch.

    Counts are upserted into ``<output>/counts`` as they grow, and Spark evicts closed windows from its state store. The
    job keeps every record the per-record watermark keeps, and possibly some that it drops. Bad records are skipped.
    """
    actions_df = accepted(
        parse_shop_actions(
            BEHAVIOR_TOPIC.read_stream(spark, source, run.files_per_batch), ["user_id"]
        )
    )
    return upsert_periodic_counts(
        actions_df, ["user_id"], WindowRule(size, delay), output, run
    )


def count_names_periodically(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    size: Duration = EVENT_WINDOW,
    delay: Duration = WATERMARK_DELAY,
    lateness: Duration = ALLOWED_LATENESS,
    run: Run = Run(),
) -> DataFrame:
    """Count events per name and window using Spark's built-in watermark, keeping windows open for the allowed lateness.

    Counts appear in ``<output>/counts`` before their window ends and are upserted as they grow. Bad records are skipped.
    """
    events_df = accepted(
        parse_named_events(
            NAMED_EVENT_LINES.read_stream(spark, source, run.files_per_batch), ["name"]
        )
    )
    return upsert_periodic_counts(
        events_df, ["name"], WindowRule(size, delay, lateness), output, run
    )
