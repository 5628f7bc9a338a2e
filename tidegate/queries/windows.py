"""Batch tumbling-window counts and sums over stored feeds. No records are dropped as late."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, date_format

from tidegate.analytics.shop import ACTIVITY_WINDOW
from tidegate.functions.times import PLAIN_PATTERN, subtract_duration
from tidegate.jobs import loads, summaries
from tidegate.jobs.event_counts import EVENT_WINDOW
from tidegate.operators.windows import (
    aggregate_windows,
    sum_windows,
    window_labels,
    with_running_total,
)
from tidegate.plans.scratch import create_scratch_folder
from tidegate.queries.inputs import read_named_events, read_shop_actions
from tidegate.queries.sql_fragments import (
    ACTION_CTES,
    NAMED_EVENT_CTES,
    window_start_sql,
    window_labels_sql,
)
from tidegate.session import configure
from tidegate.sources.feeds import BEHAVIOR_TOPIC, NAMED_EVENT_LINES


def event_value_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and sum finite values per event type and minute in the typed ``events`` table.

    Demonstrates the window operators on a table that needs no parsing. Non-finite values are excluded from the sum
    because a single NaN would propagate to the result.
    """
    events_df = configure(spark).read.parquet(f"{data_dir}/events.parquet")
    timestamped_df = events_df.withColumn("event_time", col("ts").cast("timestamp"))
    return sum_windows(timestamped_df, ["event_type"], EVENT_WINDOW, weight="value")


EVENT_VALUE_SUMS_SQL = f"""
SELECT event_type, w AS window_start, w + INTERVAL 1 MINUTE AS window_end,
    count(*) AS cnt, sum(value) FILTER (isfinite(value)) AS total
FROM (SELECT *, {window_start_sql("ts", 1)} AS w FROM events WHERE ts IS NOT NULL) GROUP BY event_type, w"""


def user_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shop actions per user and 30-minute window.

    Includes every valid record regardless of lateness, so it is the ground truth for validating streaming counts.
    """
    return aggregate_windows(
        read_shop_actions(spark, data_dir, "user_id"), ["user_id"], ACTIVITY_WINDOW
    )


USER_WINDOW_COUNTS_SQL = f"""WITH {ACTION_CTES}
SELECT user_id, w AS window_start, w + INTERVAL 30 MINUTE AS window_end, count(*) AS cnt
FROM half_hours GROUP BY user_id, w"""


def minute_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize named events per minute: event count, distinct name count, and first and last event times."""
    return aggregate_windows(
        read_named_events(spark, data_dir, "name"),
        [],
        EVENT_WINDOW,
        count("*").alias("cnt"),
        count_distinct("name").alias("name_cnt"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )


MINUTE_SUMMARIES_SQL = f"""WITH {NAMED_EVENT_CTES}
SELECT w AS window_start, w + INTERVAL 1 MINUTE AS window_end, count(*) AS cnt, count(DISTINCT name) AS name_cnt,
    min(event_time) AS first_time, max(event_time) AS last_time
FROM minutes GROUP BY w"""


def labelled_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count named events per minute, with each window's bounds and last millisecond formatted as strings.

    Window ends are exclusive, so the last millisecond is provided for consumers that need an inclusive upper bound.
    """
    counts_df = aggregate_windows(read_named_events(spark, data_dir), [], EVENT_WINDOW)
    last_instant = date_format(
        subtract_duration("window_end", "1 millisecond"), f"{PLAIN_PATTERN}.SSS"
    )
    return counts_df.select(
        *window_labels(EVENT_WINDOW), last_instant.alias("last_instant"), "cnt"
    )


LABELLED_MINUTES_SQL = f"""WITH {NAMED_EVENT_CTES}
SELECT {window_labels_sql(1)}, strftime(w, '%Y-%m-%d %H:%M:59.999') AS last_instant, count(*) AS cnt FROM minutes GROUP BY w"""


def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per name and minute, with per-name and global running totals.

    ``name_total`` is the cumulative count for a name. ``running_total`` accumulates over all rows ordered by window
    and then name, and its final value is the number of valid records.
    """
    counts_df = aggregate_windows(
        read_named_events(spark, data_dir, "name"), ["name"], EVENT_WINDOW
    ).drop("window_end")
    # After aggregation a name has at most one row per minute, so even hot keys have small window partitions.
    name_total = F.sum("cnt").over(Window.partitionBy("name").orderBy("window_start"))
    return with_running_total(counts_df.withColumn("name_total", name_total), ["name"])


RUNNING_TOTALS_SQL = f"""WITH {NAMED_EVENT_CTES}
SELECT name, w AS window_start, cnt, CAST(sum(cnt) OVER (PARTITION BY name ORDER BY w) AS BIGINT) AS name_total,
    CAST(sum(cnt) OVER (ORDER BY w, name NULLS FIRST) AS BIGINT) AS running_total
FROM (SELECT name, w, count(*) AS cnt FROM minutes GROUP BY ALL)"""


def rolled_up_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up named event counts by minute, half hour and day, per name and overall.

    Dashboards can switch granularity without rescanning the feed. ``all_names`` distinguishes overall totals from
    rows whose name is null.
    """
    return summaries.roll_up_events(
        spark, NAMED_EVENT_LINES.path(data_dir), create_scratch_folder(spark)
    )


ROLLED_UP_COUNTS_SQL = f"""WITH {NAMED_EVENT_CTES},
sized AS (SELECT name, event_time, unnest([1, 30, 1440]) AS window_minutes FROM named)
SELECT window_minutes, w AS window_start, grouping(name) = 1 AS all_names, name, count(*) AS cnt
FROM (SELECT *, {window_start_sql("event_time", "window_minutes")} AS w FROM sized)
GROUP BY window_minutes, w, ROLLUP (name)"""


def backfilled_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill user activity from the whole topic into a date-partitioned table and read it back.

    Late records are included, so the backfill recovers anything the streaming job dropped or missed.
    """
    return loads.backfill_user_activity(
        spark, BEHAVIOR_TOPIC.path(data_dir), create_scratch_folder(spark)
    )


BACKFILLED_ACTIVITY_SQL = f"SELECT CAST(window_start AS DATE) AS event_date, * FROM ({USER_WINDOW_COUNTS_SQL})"


def loaded_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user activity after merging one incremental load per arrival date.

    ``cnt`` matches a full recount while each run processes only one day. ``first_load``, ``last_load`` and ``loads``
    show which windows were updated by later loads.
    """
    return loads.load_user_activity(
        spark,
        BEHAVIOR_TOPIC.path(data_dir),
        create_scratch_folder(spark),
        last_date=date.max,
    )


LOADED_ACTIVITY_SQL = f"""WITH {ACTION_CTES}
SELECT user_id, w AS window_start, count(*) AS cnt,
    min(day) AS first_load, max(day) AS last_load, count(DISTINCT day) AS loads
FROM (SELECT *, CAST(arrival_time AS DATE) AS day FROM half_hours) GROUP BY user_id, w"""
