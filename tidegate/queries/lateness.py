"""Queries for inspecting late data and tuning watermarks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidegate.analytics import watermark_tuning
from tidegate.analytics.shop import ACTIVITY_WINDOW
from tidegate.functions.times import subtract_duration, window_start
from tidegate.jobs import late_data
from tidegate.jobs.event_counts import (
    WATERMARK_DELAY,
    EVENT_WINDOW,
    ALLOWED_LATENESS,
    count_user_activity,
)
from tidegate.operators.lateness import (
    WindowRule,
    drop_late,
    compute_window_firings,
    with_assigned_time,
    with_lateness_status,
    with_watermark,
)
from tidegate.plans.scratch import Stored, create_scratch_folder
from tidegate.queries.inputs import read_named_events, read_shop_actions
from tidegate.queries.sql_fragments import (
    ACTION_CTES,
    NAMED_EVENT_CTES,
    window_start_sql,
    elapsed_millis_sql,
)
from tidegate.sources.feeds import BEHAVIOR_TOPIC, NAMED_EVENT_LINES

_MINUTE_RULE = WindowRule(EVENT_WINDOW, WATERMARK_DELAY, ALLOWED_LATENESS)
_SWEPT_DELAYS = [0, 5, 10, 30, 60, 300]
_SWEPT_LATENESSES = [0, 15, 60]


def _read_events(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    return read_named_events(spark, data_dir, *fields).select(
        "seq", *fields, "event_time"
    )


def event_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each named event with the watermark at its arrival and a flag for being behind that watermark.

    Use this to trace why a record was or was not counted. The watermark is global across names, and is null for the
    first record.
    """
    watermarked = with_watermark(_read_events(spark, data_dir), WATERMARK_DELAY)
    return watermarked.withColumn(
        "is_behind", (col("event_time") < col("watermark")).eqNullSafe(True)
    )


EVENT_WATERMARKS_SQL = f"""WITH {NAMED_EVENT_CTES}
SELECT seq, event_time, watermark, coalesce(event_time < watermark, false) AS is_behind FROM named"""


def restamped_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each named event the maximum event time seen so far and flag whether its window changes.

    ``moved`` marks the records that monotonic timestamps would place in the wrong minute.
    """
    window_changed = window_start("event_time", EVENT_WINDOW) != window_start(
        "assigned_time", EVENT_WINDOW
    )
    restamped = with_assigned_time(_read_events(spark, data_dir))
    return restamped.withColumns(
        {
            "watermark": subtract_duration("assigned_time", WATERMARK_DELAY),
            "moved": window_changed,
        }
    )


RESTAMPED_EVENTS_SQL = f"""WITH {NAMED_EVENT_CTES}
SELECT seq, event_time, greatest(event_time, time_seen) AS assigned_time,
    assigned_time - INTERVAL 10 SECOND AS watermark, {window_start_sql("assigned_time", 1)} <> w AS moved
FROM minutes"""


def kept_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the named events that arrived while their one-minute window was still open.

    Uses the stored feed to reconstruct the input of a streaming count with no allowed lateness.
    """
    return drop_late(
        _read_events(spark, data_dir, "name"), WindowRule(EVENT_WINDOW, WATERMARK_DELAY)
    )


KEPT_EVENTS_SQL = f"WITH {NAMED_EVENT_CTES} SELECT seq, name, event_time, w AS window_start FROM minutes WHERE status = 'on_time'"


def firings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every window firing per name and minute: the on-time count, then one update per late record.

    Shows how many updates consumers of a streaming count must handle. ``trigger_seq`` identifies the late record, and
    is null for the on-time firing.
    """
    events = Stored(_read_events(spark, data_dir, "name"))
    return compute_window_firings(
        events.view(with_lateness_status(events, _MINUTE_RULE)), ["name"]
    )


FIRINGS_SQL = f"""WITH {NAMED_EVENT_CTES}
SELECT name, w AS window_start, 0 AS firing, NULL AS trigger_seq, count(*) AS cnt
FROM minutes WHERE status = 'on_time' GROUP BY name, w
UNION ALL
SELECT name, w, count(*) FILTER (status = 'late') OVER so_far AS firing, seq, count(*) OVER so_far
FROM minutes WHERE status <> 'dropped' WINDOW so_far AS (PARTITION BY name, w ORDER BY seq) QUALIFY firing > 0"""


def routed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the named event stream to on-time, late and dropped outputs and return their union.

    Every valid record goes to exactly one output, so dropped records can still be inspected or backfilled.
    """
    return late_data.route_late_events(
        spark, NAMED_EVENT_LINES.path(data_dir), create_scratch_folder(spark)
    )


ROUTED_EVENTS_SQL = f"WITH {NAMED_EVENT_CTES} SELECT seq, name, behavior, event_time, w AS window_start, status FROM minutes"


def understated_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the user activity job, reconcile its table and return the counts affected by dropped late records.

    ``live_cnt`` is the count the job published and ``full_cnt`` is the full recount. Windows with no dropped records
    are omitted.
    """
    topic_path = BEHAVIOR_TOPIC.path(data_dir)
    output = create_scratch_folder(spark)
    count_user_activity(spark, topic_path, output)
    return late_data.reconcile_user_activity(spark, topic_path, output)


UNDERSTATED_ACTIVITY_SQL = f"""WITH {ACTION_CTES}
SELECT user_id, w AS window_start,
    count(*) FILTER (kept) AS live_cnt, count(*) FILTER (NOT kept) AS dropped_cnt, count(*) AS full_cnt
FROM half_hours GROUP BY user_id, w HAVING dropped_cnt > 0"""


def guarded_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted, dropped and future-dated events per minute, excluding future-dated events from the watermark.

    Otherwise, clock skew in one producer would close windows early for all of them. A record is ``ahead`` if its event
    time is more than 10 seconds after its arrival time.
    """
    return late_data.count_events_guarded(
        spark, NAMED_EVENT_LINES.path(data_dir), create_scratch_folder(spark)
    )


GUARDED_COUNTS_SQL = f"""WITH {NAMED_EVENT_CTES},
guarded AS (
    SELECT w, event_time > arrival_time + INTERVAL 10 SECOND AS is_ahead,
        max(if(is_ahead, NULL, event_time)) OVER (ORDER BY seq) >= w + INTERVAL 70 SECOND AS is_closed
    FROM minutes)
SELECT w AS window_start, count(*) FILTER (NOT is_ahead AND NOT is_closed) AS cnt,
    count(*) FILTER (NOT is_ahead AND is_closed) AS dropped, count(*) FILTER (is_ahead) AS ahead
FROM guarded GROUP BY w"""


def partition_watermark_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shop actions dropped per 30-minute window under a global watermark and the minimum partition watermark.

    The difference is the loss caused by event-time skew between partitions rather than by late producers.
    """
    rule = WindowRule(ACTIVITY_WINDOW, WATERMARK_DELAY)
    return watermark_tuning.compare_partition_watermarks(
        read_shop_actions(spark, data_dir), rule
    )


PARTITION_WATERMARK_LOSSES_SQL = f"""WITH {ACTION_CTES},
watched AS (SELECT *, unnest((SELECT list(DISTINCT topic_partition) FROM actions)) AS other FROM half_hours),
marks AS (
    SELECT seq, w, kept,
        max(if(topic_partition = other, event_time, NULL)) OVER (PARTITION BY other ORDER BY seq) AS newest
    FROM watched),
judged AS (
    SELECT w, kept, bool_and(coalesce(newest >= w + INTERVAL 1810 SECOND, false)) AS passed_by_all
    FROM marks GROUP BY seq, w, kept)
SELECT w AS window_start, count(*) AS records,
    count(*) FILTER (NOT kept) AS dropped_global, count(*) FILTER (passed_by_all) AS dropped_aligned
FROM judged GROUP BY w"""


def delay_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time, late and dropped named events for each combination of watermark delay and allowed lateness.

    A longer delay drops fewer records but adds latency. This quantifies the trade-off for the one-minute window jobs.
    """
    return watermark_tuning.sweep_watermark_delays(
        read_named_events(spark, data_dir),
        EVENT_WINDOW,
        _SWEPT_DELAYS,
        _SWEPT_LATENESSES,
    )


DELAY_CHOICES_SQL = f"""WITH {NAMED_EVENT_CTES},
delays AS (SELECT unnest({_SWEPT_DELAYS}) AS delay_seconds),
choices AS (SELECT *, unnest({_SWEPT_LATENESSES}) AS lateness_seconds FROM delays),
overdue AS (SELECT coalesce(date_diff('second', w, time_seen) - 60, -1) AS seconds FROM minutes)
SELECT delay_seconds, lateness_seconds,
    (SELECT count(*) FROM overdue WHERE seconds < delay_seconds) AS on_time,
    (SELECT count(*) FROM overdue WHERE seconds - delay_seconds BETWEEN 0 AND lateness_seconds - 1) AS late,
    (SELECT count(*) FROM overdue WHERE seconds >= delay_seconds + lateness_seconds) AS dropped
FROM choices"""


def watermark_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the future-dated named events that advanced the watermark and count the records dropped after each.

    Identifies the producers whose clock skew causes the most data loss, and whether :func:`guarded_counts` is needed.
    """
    return watermark_tuning.detect_watermark_jumps(
        read_named_events(spark, data_dir, "name"), _MINUTE_RULE
    )


WATERMARK_JUMPS_SQL = f"""WITH {NAMED_EVENT_CTES},
records AS (
    SELECT *, lead(seq) OVER (ORDER BY seq) AS beaten_at FROM named WHERE time_seen IS NULL OR event_time > time_seen)
SELECT jump.seq, jump.name, jump.event_time, {elapsed_millis_sql("jump.arrival_time", "jump.event_time")} AS lead_ms,
    count(after.seq) AS followers, count(*) FILTER (after.w + INTERVAL 70 SECOND <= jump.event_time) AS dropped
FROM (SELECT * FROM records WHERE event_time > arrival_time + INTERVAL 10 SECOND) AS jump
LEFT JOIN minutes AS after ON after.seq > jump.seq AND after.seq < coalesce(jump.beaten_at, 9223372036854775807)
GROUP BY ALL"""


def fire_latencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each one-minute window's latency from window end to first firing, and the record that finalised it.

    A window fires only when a later record arrives, so idle periods delay it. ``latency_ms`` is negative if a
    future-dated record fired the window early, and null if it never fired.
    """
    return watermark_tuning.compute_trigger_latency(
        read_named_events(spark, data_dir), _MINUTE_RULE
    )


FIRE_LATENCIES_SQL = f"""WITH {NAMED_EVENT_CTES},
closers AS (
    SELECT w, (SELECT min(seq) FROM named WHERE event_time >= w + INTERVAL 70 SECOND) AS fire_seq,
        (SELECT min(seq) FROM named WHERE event_time >= w + INTERVAL 85 SECOND) AS final_seq
    FROM (SELECT DISTINCT w FROM minutes))
SELECT w AS window_start, fire_seq, arrival_time AS fire_time,
    {elapsed_millis_sql("w + INTERVAL 1 MINUTE", "arrival_time")} AS latency_ms, final_seq
FROM closers LEFT JOIN named ON seq = fire_seq"""
