"""Queries that return the final results of the event-time streaming count jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegate.jobs import event_counts
from tidegate.plans.scratch import create_scratch_folder
from tidegate.queries.sql_fragments import (
    ACTION_CTES,
    LONG_FORMAT,
    NAMED_EVENT_CTES,
    window_start_sql,
    window_labels_sql,
)
from tidegate.sources.feeds import BEHAVIOR_TOPIC, NAMED_EVENT_LINES


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shop actions per user and 30-minute window, dropping late records for closed windows.

    Matches what a live consumer of the topic would have published: a record is dropped if event time was already 10
    seconds past the end of its window when it arrived. Records without a user are grouped under a null key.
    """
    return event_counts.count_user_activity(
        spark, BEHAVIOR_TOPIC.path(data_dir), create_scratch_folder(spark)
    )


USER_ACTIVITY_SQL = f"""WITH {ACTION_CTES}
SELECT user_id, {window_labels_sql(30)}, count(*) AS cnt FROM half_hours WHERE kept GROUP BY user_id, w"""


def name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per name and minute with 15 seconds of allowed lateness.

    A window first fires when event time is 10 seconds past its end, so consumers need not wait for late records.
    Returns the final table after all late updates.
    """
    return event_counts.count_names(
        spark, NAMED_EVENT_LINES.path(data_dir), create_scratch_folder(spark)
    )


NAME_COUNTS_SQL = f"""WITH {NAMED_EVENT_CTES}
SELECT {window_labels_sql(1)}, name, count(*) AS cnt FROM minutes WHERE status <> 'dropped' GROUP BY name, w"""


def cumulative_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a running count by name and minute, assigning each record the maximum event time seen so far.

    Timestamps are monotonic, so no record is late, but out-of-order records may count in a later minute. ``cnt``
    accumulates across names and windows, ending at the number of valid records. A null name is shown as ``(null)``.
    """
    return event_counts.count_names_cumulatively(
        spark, NAMED_EVENT_LINES.path(data_dir), create_scratch_folder(spark)
    )


CUMULATIVE_NAME_COUNTS_SQL = f"""WITH {NAMED_EVENT_CTES},
counts AS (
    SELECT name AS raw_name, {window_start_sql("greatest(event_time, time_seen)", 1)} AS w, count(*) AS n FROM named GROUP BY ALL)
SELECT {window_labels_sql(1, LONG_FORMAT)}, '(' || ifnull(raw_name, 'null') || ')' AS name,
    CAST(sum(n) OVER (ORDER BY w, raw_name NULLS FIRST) AS BIGINT) AS cnt
FROM counts"""


def global_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all events per minute, dropping late records for closed windows.

    Measures overall feed volume. There is no grouping key, but partial aggregation keeps any one task from processing
    an entire window.
    """
    return event_counts.count_all_events(
        spark, NAMED_EVENT_LINES.path(data_dir), create_scratch_folder(spark)
    )


GLOBAL_COUNTS_SQL = f"""WITH {NAMED_EVENT_CTES}
SELECT {window_labels_sql(1)}, count(*) AS cnt FROM minutes WHERE status = 'on_time' GROUP BY w"""


def deduplicated_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count user activity after deduplicating redelivered messages.

    The deduplication key is the partition and offset, so identical payloads at different offsets both count.
    Late records for closed windows are dropped, as in :func:`user_activity`.
    """
    return event_counts.count_distinct_deliveries(
        spark, BEHAVIOR_TOPIC.path(data_dir), create_scratch_folder(spark)
    )


DEDUPLICATED_ACTIVITY_SQL = f"""WITH {ACTION_CTES},
firsts AS (
    SELECT user_id, {window_start_sql("event_time", 30)} AS w,
        max(event_time) OVER (ORDER BY seq) - INTERVAL 10 SECOND AS mark
    FROM actions WHERE seq IN (SELECT min(seq) FROM behavior_topic GROUP BY topic_partition, topic_offset))
SELECT user_id, w AS window_start, count(*) AS cnt FROM firsts WHERE mark < w + INTERVAL 30 MINUTE GROUP BY ALL"""


def category_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actions by type and active users per category and 30-minute window.

    Gives merchandisers a live view of demand. Unknown behaviors count as ``other_cnt``, ``user_cnt`` is exact,
    and late records for closed windows are dropped.
    """
    return event_counts.count_category_behaviors(
        spark, BEHAVIOR_TOPIC.path(data_dir), create_scratch_folder(spark)
    )


CATEGORY_DASHBOARD_SQL = f"""WITH {ACTION_CTES}
SELECT category_id, w AS window_start,
    count(*) FILTER (behavior = 'view') AS view_cnt, count(*) FILTER (behavior = 'fav') AS fav_cnt,
    count(*) FILTER (behavior = 'cart') AS cart_cnt, count(*) FILTER (behavior = 'buy') AS buy_cnt,
    count(*) - view_cnt - fav_cnt - cart_cnt - buy_cnt AS other_cnt, count(DISTINCT user_id) AS user_cnt
FROM half_hours WHERE kept GROUP BY category_id, w"""


def periodic_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count user activity with a watermark that advances once per micro-batch, so some late records may be kept.

    Each count lies between that of :func:`user_activity` and a full recount. In exchange, counts are emitted while
    their window is still open.
    """
    return event_counts.count_user_activity_periodically(
        spark, BEHAVIOR_TOPIC.path(data_dir), create_scratch_folder(spark)
    )


def periodic_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per name and minute with allowed lateness and a watermark that advances once per micro-batch.

    Each count lies between that of :func:`name_counts` and a full recount, and is emitted while its window is open.
    """
    return event_counts.count_names_periodically(
        spark, NAMED_EVENT_LINES.path(data_dir), create_scratch_folder(spark)
    )


def users_so_far(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative daily counts of actions, distinct users and distinct buyers for each 30-minute window.

    Late records for closed windows are dropped, as in a live consumer. Counts never decrease within a date.
    """
    return event_counts.count_users_today(
        spark, BEHAVIOR_TOPIC.path(data_dir), create_scratch_folder(spark)
    )


USERS_SO_FAR_SQL = f"""WITH {ACTION_CTES},
counted AS (SELECT *, CAST(w AS DATE) AS event_date FROM half_hours WHERE kept)
SELECT event_date, window_start, count(*) AS actions, count(DISTINCT user_id) AS users,
    count(DISTINCT user_id) FILTER (behavior = 'buy') AS buyers
FROM (SELECT DISTINCT event_date, w AS window_start FROM counted) JOIN counted USING (event_date)
WHERE w <= window_start GROUP BY event_date, window_start"""
