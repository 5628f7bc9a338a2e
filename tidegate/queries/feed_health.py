"""Data quality reports on feed completeness, timeliness and schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tidegate.analytics import feed_health
from tidegate.operators.ingest import NAMED_EVENT, SHOP_ACTION, decode_payloads
from tidegate.queries.inputs import read_named_events, read_raw_feed, read_shop_actions
from tidegate.queries.sql_fragments import (
    ACTION_CTES,
    NAMED_EVENT_CTES,
    window_start_sql,
    elapsed_millis_sql,
)
from tidegate.sources.feeds import (
    BEHAVIOR_LINES,
    BEHAVIOR_TOPIC,
    NAMED_EVENT_LINES,
    TOKEN_LINES,
    USER_INFO_LINES,
    Feed,
)

_TIMED_FEEDS = (
    BEHAVIOR_TOPIC,
    NAMED_EVENT_LINES,
    TOKEN_LINES,
    BEHAVIOR_LINES,
    USER_INFO_LINES,
)


def _union_feeds(dfs_by_feed: dict[Feed, DataFrame]) -> DataFrame:
    tagged_dfs = (
        df.select(lit(feed.name).alias("feed"), "*") for feed, df in dfs_by_feed.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields in the JSON feeds: their types, record counts and first and last seen times.

    Schema drift, such as a new field or an ID changing from string to number, is the first sign of a producer change.
    """
    topic_fields = feed_health.profile_json_fields(
        decode_payloads(read_raw_feed(spark, data_dir, BEHAVIOR_TOPIC)), SHOP_ACTION
    )
    event_fields = feed_health.profile_json_fields(
        read_raw_feed(spark, data_dir, NAMED_EVENT_LINES), NAMED_EVENT
    )
    return _union_feeds({BEHAVIOR_TOPIC: topic_fields, NAMED_EVENT_LINES: event_fields})


JSON_FIELDS_SQL = f"""WITH {ACTION_CTES}, {NAMED_EVENT_CTES},
objects AS (
    SELECT 'behavior_topic' AS feed, arrival_time, object FROM actions_objects
    UNION ALL SELECT 'named_event_lines', arrival_time, object FROM named_objects),
members AS (SELECT *, unnest(json_keys(object)) AS field_name, unnest(json_type(object, '$.*')) AS kind FROM objects)
SELECT feed, field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         ELSE lower(kind) END AS json_type,
    count(*) AS records, min(arrival_time) AS first_seen, max(arrival_time) AS last_seen
FROM members GROUP BY ALL"""


def topic_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing offsets and redelivered records per topic partition.

    Missing offsets may indicate data loss, and redeliveries inflate counts. ``holes`` is the number of contiguous
    ranges of missing offsets.
    """
    return feed_health.audit_partition_offsets(
        read_raw_feed(spark, data_dir, BEHAVIOR_TOPIC, spread=False)
    )


TOPIC_OFFSETS_SQL = """
SELECT topic_partition, count(*) AS deliveries, min(topic_offset) AS first_offset, max(topic_offset) AS last_offset,
    count(*) FILTER (step = 0) AS redeliveries, CAST(sum(greatest(step - 1, 0)) AS BIGINT) AS missing_offsets,
    count(*) FILTER (step > 1) AS holes
FROM (SELECT *, topic_offset - lag(topic_offset) OVER (PARTITION BY topic_partition ORDER BY topic_offset) AS step
      FROM behavior_topic)
GROUP BY topic_partition"""


def idle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a feed was idle for more than a minute.

    Windows close only when new records advance the watermark, so these gaps delay results. Invalid records also
    count as arrivals.
    """
    arrivals = {
        feed: read_raw_feed(spark, data_dir, feed, spread=False).select("arrival_time")
        for feed in _TIMED_FEEDS
    }
    return feed_health.detect_idle_gaps(_union_feeds(arrivals))


_ARRIVALS_SQL = " UNION ".join(
    f"SELECT '{feed.name}' AS feed, make_timestamp(epoch_us(arrival_time)) AS gap_end FROM {feed.name}"
    for feed in _TIMED_FEEDS
)

IDLE_GAPS_SQL = f"""
SELECT feed, lag(gap_end) OVER (PARTITION BY feed ORDER BY gap_end) AS gap_start, gap_end,
    {elapsed_millis_sql("gap_start", "gap_end")} AS gap_ms
FROM ({_ARRIVALS_SQL}) QUALIFY gap_end > gap_start + INTERVAL 60 SECOND"""


def clock_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count named events per minute by event time, by processing time, and where both fall in the same minute.

    The difference is the error introduced by processing-time windows. It peaks around an outage and its backlog.
    """
    return feed_health.compare_event_and_arrival_counts(
        read_named_events(spark, data_dir)
    )


CLOCK_COMPARISON_SQL = f"""WITH {NAMED_EVENT_CTES},
clocks AS (SELECT w AS happened, {window_start_sql("arrival_time", 1)} AS arrived FROM minutes)
SELECT window_start, count(*) FILTER (happened = window_start) AS by_event_time,
    count(*) FILTER (arrived = window_start) AS by_arrival_time, count(*) FILTER (happened = arrived) AS in_both
FROM (SELECT *, unnest(list_distinct([happened, arrived])) AS window_start FROM clocks) GROUP BY window_start"""


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count named events per minute and flag counts above three times the mean of the preceding hour.

    Minutes without events count as zero towards the ``baseline``, and a minute after an empty hour is never a spike.
    """
    return feed_health.detect_volume_spikes(read_named_events(spark, data_dir))


VOLUME_SPIKES_SQL = f"""WITH {NAMED_EVENT_CTES},
counts AS (
    SELECT w, count(*) AS cnt, ifnull(sum(cnt) OVER last_hour, 0) AS before FROM minutes GROUP BY w
    WINDOW last_hour AS (ORDER BY w RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING))
SELECT w AS window_start, cnt, before / 60 AS baseline, before > 0 AND cnt * 20 > before AS is_spike FROM counts"""


def delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of shop action arrival delay per arrival hour.

    Useful for choosing a watermark delay. The count and ``max_ms`` are exact, and each percentile has a rank error
    of at most 0.01% of the hour's records.
    """
    return feed_health.compute_delay_percentiles(read_shop_actions(spark, data_dir))
