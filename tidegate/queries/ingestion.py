"""Queries that load the raw feeds into typed tables, quarantine tables, archives and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegate.jobs import ingestion
from tidegate.plans.scratch import create_scratch_folder
from tidegate.queries.sql_fragments import (
    ACTION_CTES,
    ISO_FORMAT,
    NAMED_EVENT_CTES,
    PLAIN_FORMAT,
    PROFILE_CTES,
    strict_timestamp_sql,
)
from tidegate.sources.feeds import (
    BEHAVIOR_LINES,
    BEHAVIOR_TOPIC,
    NAMED_EVENT_LINES,
    USER_INFO_LINES,
    Feed,
)


def _load(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return ingestion.load_feed(
        spark, feed.name, feed.path(data_dir), create_scratch_folder(spark)
    )


def typed_shop_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic's valid JSON payloads into a typed table.

    Parsing at ingestion avoids reparsing in downstream reports. IDs remain strings, and the raw ``ts`` is kept
    alongside the parsed ``event_time``.
    """
    return _load(spark, data_dir, BEHAVIOR_TOPIC)


TYPED_SHOP_ACTIONS_SQL = f"""WITH {ACTION_CTES}
SELECT seq, user_id, item_id, category_id, behavior, ts, event_time FROM actions"""


def typed_named_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid named events into a typed table.

    A line only needs to be a JSON object with a valid timestamp; a missing name or behavior becomes null.
    """
    return _load(spark, data_dir, NAMED_EVENT_LINES)


TYPED_NAMED_EVENTS_SQL = (
    f"WITH {NAMED_EVENT_CTES} SELECT seq, name, behavior, event_time FROM named"
)


def typed_behaviors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the action lines into a typed table of users and behaviors.

    A line needs two comma-separated fields. Extra fields are ignored, and empty fields remain empty strings.
    """
    return _load(spark, data_dir, BEHAVIOR_LINES)


TYPED_BEHAVIORS_SQL = (
    f"WITH {PROFILE_CTES} SELECT seq, arrival_time, user_id, behavior FROM behaviors"
)


def typed_user_infos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the profile lines into a typed table.

    A line needs four comma-separated fields: ``user_id``, ``info_1``, an unused field, and ``info_3``.
    """
    return _load(spark, data_dir, USER_INFO_LINES)


TYPED_USER_INFOS_SQL = (
    f"WITH {PROFILE_CTES} SELECT seq, arrival_time, user_id, info_1, info_3 FROM infos"
)

_VALIDATION_CTES = f"""{ACTION_CTES}, {NAMED_EVENT_CTES}, {PROFILE_CTES},
checked AS (
    SELECT 'behavior_topic' AS feed, seq, reason, raw_text FROM actions_parsed
    UNION ALL SELECT 'named_event_lines', seq, reason, raw_text FROM named_parsed
    UNION ALL SELECT 'behavior_lines', seq, if(len(fields) < 2, 'too_few_fields', NULL), raw_text FROM behavior_fields
    UNION ALL SELECT 'user_info_lines', seq, if(len(fields) < 4, 'too_few_fields', NULL), raw_text FROM info_fields)"""


def bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid records from all four parsed feeds with their rejection reasons and raw text.

    Check this when counts are lower than expected. ``reason`` is one of null_payload, not_json_object, missing_time,
    bad_time or too_few_fields.
    """
    return ingestion.quarantine_feeds(spark, data_dir, create_scratch_folder(spark))


BAD_RECORDS_SQL = (
    f"WITH {_VALIDATION_CTES} SELECT * FROM checked WHERE reason IS NOT NULL"
)


def strict_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows each feed loads in fail-fast mode, which stops at the first invalid record.

    Intended for consumers that prefer a truncated table to one with gaps. Feeds load independently, and the report
    has one row per feed.
    """
    return ingestion.load_feeds_strictly(
        spark, data_dir, create_scratch_folder(spark)
    ).drop("reason", "raw_text")


STRICT_LOAD_REPORT_SQL = f"""WITH {_VALIDATION_CTES},
feeds(feed) AS (VALUES ('behavior_topic'), ('named_event_lines'), ('behavior_lines'), ('user_info_lines')),
marked AS (SELECT *, min(seq) FILTER (reason IS NOT NULL) OVER (PARTITION BY feed) AS stop FROM checked)
SELECT feed, stop IS NULL AS passed, stop AS first_bad_seq,
    count(seq) FILTER (stop IS NULL OR seq < stop) AS rows_before, count(seq) AS total_rows
FROM feeds LEFT JOIN marked USING (feed) GROUP BY feed, stop"""


def repaired_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover quarantined shop actions by parsing their timestamps with fallback formats.

    Some producers write timestamps with a space, with slashes, with milliseconds or as epoch milliseconds. ``new_ts``
    is the timestamp in the feed's standard format.
    """
    output = create_scratch_folder(spark)
    ingestion.load_feed(
        spark, BEHAVIOR_TOPIC.name, BEHAVIOR_TOPIC.path(data_dir), output
    )
    return ingestion.repair_quarantined_actions(spark, output)


_FALLBACK_TIME_FORMATS = (
    PLAIN_FORMAT,
    "'%Y/%m/%d %H:%M:%S'",
    "'%Y-%m-%dT%H:%M:%S.%gZ'",
)

REPAIRED_TIMES_SQL = f"""WITH {ACTION_CTES}
SELECT seq, user_id, ts AS old_ts,
    strftime(coalesce({", ".join(strict_timestamp_sql("ts", time_format) for time_format in _FALLBACK_TIME_FORMATS)},
        if(regexp_full_match(ts, '[0-9]{{13}}'), epoch_ms(try_cast(ts AS BIGINT)), NULL)), {ISO_FORMAT}) AS new_ts
FROM actions_parsed WHERE reason = 'bad_time' AND new_ts IS NOT NULL"""


def topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every topic message as decoded text with its partition and offset.

    The archive keeps messages beyond broker retention for backfills and audits, including redeliveries and invalid
    payloads.
    """
    return ingestion.archive_topic(
        spark, BEHAVIOR_TOPIC.path(data_dir), create_scratch_folder(spark)
    )


TOPIC_ARCHIVE_SQL = f"""WITH {ACTION_CTES}
SELECT seq, topic_partition, topic_offset, CAST(arrival_time AS DATE) AS arrival_date, raw_text AS payload_text
FROM actions_texts"""


def printed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the valid named events as text tuples and read them back.

    Each line has the format ``(name,behavior,millis)``, for tools that consume plain text. Line breaks inside a value
    are replaced with spaces.
    """
    return ingestion.export_events(
        spark, NAMED_EVENT_LINES.path(data_dir), create_scratch_folder(spark)
    )


PRINTED_EVENTS_SQL = f"""WITH {NAMED_EVENT_CTES}
SELECT translate(concat('(', ifnull(name, 'null'), ',', ifnull(behavior, 'null'), ',', epoch_ms(event_time), ')'),
    chr(13) || chr(10), '  ') AS line_text
FROM named"""
